"""SQL statements of what the published queries return, written for DuckDB over the
input tables.

The ``.sql`` files beside the plans state what a query returns in plain SQL; tests
run them over the same Parquet tables and compare with the Spark plans. Files use
``{name}`` placeholders for shared sub-queries (such as the staging of raw lines),
filled in by ``render``.
"""

from __future__ import annotations

from pathlib import Path

from ledgerlake.constants import NON_PRODUCT_CODES, SHIPPING_CODES, WHITESPACE_CHARS

HERE = Path(__file__).parent


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _ratio(num: str, den: str, digits: int, factor: int) -> str:
    """round(num * factor / den, digits), halves away from zero, in exact integers;
    num and den carry two decimals. NULL when den is 0 or NULL."""
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {factor * 10**digits})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((abs({n}) * 2 + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (
        f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(38, 0)) * {1 / 10**digits:.{digits}f} AS DECIMAL(38, {digits})) END"
    )


# The warehouse's transaction types; the first condition that holds decides, else it is a SALE.
TYPE_CONDITIONS = (
    ("CANCELLATION", "Invoice ILIKE 'C%'"),
    ("ADJUSTMENT", "Invoice ILIKE 'A%'"),
    ("SHIPPING", f"StockCode IN ({', '.join(map(_quoted, SHIPPING_CODES))})"),
    ("WRITE_OFF", "Quantity < 0"),
)

# Shared sub-queries that are not published queries themselves.
HELPERS = ("etl_star", "dim_date_fixed", "etl_loaded_fact")


def names(include_helpers: bool = False) -> list[str]:
    """Queries with an SQL statement (and, on request, the shared sub-queries)."""
    found = sorted(p.stem for p in HERE.glob("*.sql"))
    return found if include_helpers else [n for n in found if n not in HELPERS]


def render(name: str) -> str:
    """The SQL of ``name`` with its shared sub-queries filled in."""
    text = (HERE / f"{name}.sql").read_text()
    parts = {
        "ws": _quoted(WHITESPACE_CHARS),
        "non_product_codes": ", ".join(map(_quoted, NON_PRODUCT_CODES)),
        "shipping_codes": ", ".join(map(_quoted, SHIPPING_CODES)),
        "type_rule": " ".join(["CASE", *[f"WHEN {test} THEN '{name}'" for name, test in TYPE_CONDITIONS], "ELSE 'SALE' END"]),
        "growth": _ratio("revenue - prev", "prev", 2, 100),
        "return_rate": _ratio("cancelled_revenue", "sales_revenue", 1, 100),
        "kpi_return_rate": _ratio("-cancelled", "sales", 1, 100),
        "kpi_order_value": _ratio("net_revenue", "orders", 2, 1),
        "guest_share": _ratio("guest_revenue", "revenue", 2, 100),
        "revenue_share": _ratio("total_revenue", "all_revenue", 2, 100),
    }
    for sub in names(include_helpers=True):
        if "{" + sub + "}" in text:
            parts[sub] = render(sub)
    return text.format(**parts)
