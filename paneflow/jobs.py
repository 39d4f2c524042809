"""Job registry: every ready-made job with the sink its output goes to.

Used by the command line (``python -m paneflow``) and by anyone who wants to
run a job by name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paneflow.plans import attendance, bank, device, feeds, food, game, payroll, retail, text, risk


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    # "table", "lines", "routes", "daily_table" and "history" (both appended to), "messages"
    # (the table and a message per row), "positions" (merged into the table that is there) or
    # "clean_and_rejects" (rows without a reason in one table, the others in another)
    sink: str
    doc: str
    rejects: Callable[[SparkSession, str], DataFrame] | None = None  # goes to a quarantine beside the table
    write: Callable[[SparkSession, str], DataFrame] | None = None  # the rows to write, if not those of run


def _job(fn, sink: str = "table", rejects=None, write=None) -> Job:
    first_paragraph = (fn.__doc__ or "").strip().split("\n\n")[0]
    return Job(fn, sink, " ".join(first_paragraph.split()), rejects, write)


JOBS: dict[str, Job] = {
    "attendance_count": _job(attendance.attendance_count, "lines"),
    "attendance_count_by_dept": _job(attendance.attendance_count_by_dept, "lines"),
    "attendance_departments": _job(attendance.attendance_departments),
    "regular_employees": _job(attendance.regular_employees, "lines"),
    "employee_locations": _job(attendance.employee_locations, "lines"),
    "attendance_excluding": _job(attendance.attendance_excluding, "lines"),
    "route_names": _job(attendance.route_names, "routes"),
    "attendance_rejects": _job(attendance.attendance_rejects, "clean_and_rejects", write=attendance.validated_attendance),
    "daily_attendance_by_dept": _job(attendance.daily_attendance_by_dept),
    "employee_attendance_summary": _job(attendance.employee_attendance_summary),
    "unmatched_contacts": _job(attendance.unmatched_contacts),
    "duplicate_attendance_lines": _job(attendance.duplicate_attendance_lines),
    "word_count": _job(text.word_count, "lines"),
    "approx_top_words": _job(text.approx_top_words),
    "salary_mean": _job(payroll.salary_mean),
    "salary_totals": _job(payroll.salary_totals),
    "card_defaulters": _job(bank.card_defaulters, "lines"),
    "card_fraud_points": _job(bank.card_fraud_points, "lines"),
    "medical_loan_defaulters": _job(bank.medical_loan_defaulters, "lines"),
    "personal_loan_defaulters": _job(bank.personal_loan_defaulters, "lines"),
    "personal_loan_defaulters_strict": _job(bank.personal_loan_defaulters_strict, "lines"),
    "loan_defaulters": _job(bank.loan_defaulters, "lines"),
    "defaulter_report": _job(bank.defaulter_report, "lines"),
    "personal_loan_gaps": _job(bank.personal_loan_gaps),
    "customer_name_conflicts": _job(bank.customer_name_conflicts),
    "loan_payment_delays": _job(bank.loan_payment_delays),
    "card_utilisation_by_type": _job(bank.card_utilisation_by_type),
    "card_unpaid_balance": _job(bank.card_unpaid_balance),
    "card_monthly_points": _job(bank.card_monthly_points),
    "bank_input_rejects": _job(bank.bank_input_rejects),
    "card_default_risk_model": _job(risk.card_default_risk_model),
    "card_default_risk_model_eval": _job(risk.card_default_risk_model_eval, "history"),
    "clean_food_orders": _job(food.clean_food_orders, "daily_table"),
    "restaurant_daily_orders": _job(food.restaurant_daily_orders),
    "dishes_ordered_together": _job(food.dishes_ordered_together),
    "food_order_duplicates": _job(food.food_order_duplicates),
    "game_messages_parsed": _job(game.game_messages_parsed, rejects=game.game_message_rejects),
    "game_message_rejects": _job(game.game_message_rejects),
    "battle_points": _job(game.battle_points),
    "player_scores": _job(game.player_scores, "messages"),
    "team_scores": _job(game.team_scores, "messages"),
    "weapon_sessions": _job(game.weapon_sessions),
    "weapon_sessions_by_arrival": _job(game.weapon_sessions_by_arrival),
    "weapon_session_messages": _job(game.weapon_session_messages, "messages"),
    "mean_points_per_weapon": _job(game.mean_points_per_weapon),
    "player_weekly_retention": _job(game.player_weekly_retention),
    "player_session_stats": _job(game.player_session_stats),
    "weapon_matchups": _job(game.weapon_matchups),
    "team_game_totals": _job(game.team_game_totals),
    "battle_time_quantiles": _job(game.battle_time_quantiles),
    "approx_distinct_players_per_hour": _job(game.approx_distinct_players_per_hour),
    "top_players_by_points": _job(game.top_players_by_points),
    "device_locations": _job(device.device_locations, "daily_table"),
    "device_locations_dedup": _job(device.device_locations_dedup),
    "device_message_rejects": _job(device.device_message_rejects),
    "device_hourly_occupancy": _job(device.device_hourly_occupancy),
    "device_location_moves": _job(device.device_location_moves),
    "location_hierarchy_occupancy": _job(device.location_hierarchy_occupancy),
    "device_occupancy_approx": _job(device.device_occupancy_approx),
    "device_latest_positions": _job(device.device_latest_positions, "positions", write=device.numbered_positions),
    "device_dwell_sessions": _job(device.device_dwell_sessions),
    "device_visit_durations": _job(device.device_visit_durations),
    "store_messages_parsed": _job(retail.store_messages_parsed, rejects=retail.store_message_rejects),
    "store_message_rejects": _job(retail.store_message_rejects),
    "retail_profit_tumbling": _job(retail.retail_profit_tumbling, "messages"),
    "retail_profit_sliding": _job(retail.retail_profit_sliding),
    "retail_profit_sessions": _job(retail.retail_profit_sessions),
    "retail_profit_every_five": _job(retail.retail_profit_every_five),
    "retail_profit_every_five_accumulating": _job(retail.retail_profit_every_five_accumulating),
    "retail_profit_first_delay": _job(retail.retail_profit_first_delay),
    "retail_profit_panes": _job(retail.retail_profit_panes),
    "retail_profit_late_dropped": _job(retail.retail_profit_late_dropped),
    "retail_profit_by_publish_time": _job(retail.retail_profit_by_publish_time),
    "retail_profit_by_store_day": _job(retail.retail_profit_by_store_day),
    "retail_demand_forecast": _job(retail.retail_demand_forecast),
    "retail_loss_summary": _job(retail.retail_loss_summary),
    "store_message_lateness": _job(retail.store_message_lateness),
    "redelivered_messages": _job(feeds.redelivered_messages),
}
