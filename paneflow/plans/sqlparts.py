"""SQL fragments (DuckDB dialect) shared by the checking statements."""

# White space set used when trimming: space, tab, LF, VT, FF, CR.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def dmy(expr: str) -> str:
    """Trimmed day-month-year text to a DATE, NULL when it does not parse."""
    t = strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN try_strptime({t}, '%d-%m-%Y')::DATE END)"
    )


def is_int(expr: str) -> str:
    return f"coalesce(regexp_full_match({strip(expr)}, '[+-]?[0-9]+'), false)"
