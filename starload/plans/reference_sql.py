"""Reference SQL of the jobs that have an exact result, for checking them.

Each ``sql/<job>.sql`` file states in plain DuckDB SQL, over the source
tables registered as views under their own names, what the job returns.
Queries over the star are prefixed with ``sql/initial_star.sql``, which
rebuilds the full-load star as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Jobs whose reference SQL reads the full-load star.
OVER_STAR = {
    "billing_by_country_service_month",
    "daily_operator_usage",
    "monthly_operator_settlement",
    "weekend_weekday_usage",
    "top_operators_by_month",
    "unknown_key_usage",
    "shipment_status_summary",
    "usage_vs_tap_reconciliation",
    "operator_dimension_load",
    "tariff_dimension_load",
    "rate_dimension_load",
    "tariff_mix_by_operator",
    "country_revenue_share",
    "month_over_month_growth",
    "rolling_7day_operator_usage",
    "warehouse_reference_check",
    "quarantine_summary",
}


# Jobs whose result is another job's result filtered: (base job, condition).
FILTERED = {
    "current_operator_versions": ("operator_dimension_refresh", "fecha_fin_vigencia = DATE '2999-12-31' AND sk_operador <> -1"),
}


def _body(name: str) -> str:
    lines = (_DIR / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL of one job."""
    if name in FILTERED:
        base, condition = FILTERED[name]
        return f"SELECT * FROM ({reference_sql(base)}) AS t WHERE {condition}"
    body = _body(name)
    if name not in OVER_STAR:
        return body
    star = _body("initial_star")
    if body[:4].upper() == "WITH":
        return f"WITH {star},\n{body[4:].lstrip()}"
    return f"WITH {star}\n{body}"


def available() -> list[str]:
    return sorted([p.stem for p in _DIR.glob("*.sql") if p.stem != "initial_star"] + list(FILTERED))
