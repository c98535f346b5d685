"""DuckDB SQL expressions and CTEs shared across queries."""

from collections.abc import Sequence

from salesvane.functions import labels
from salesvane.queries.period import AS_OF


def _scaled_integer_expr(value: str) -> str:
    return f"CAST(CAST({value} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"


def safe_divide_expr(numerator: str, denominator: str) -> str:
    """Build SQL for unrounded division that returns null when the denominator is zero."""
    return f"({_scaled_integer_expr(numerator)}::DOUBLE / nullif({_scaled_integer_expr(denominator)}, 0)::DOUBLE)"


def rounded_divide_expr(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for division rounded half away from zero, using integer arithmetic."""
    numerator = _scaled_integer_expr(numerator)
    denominator = f"nullif({_scaled_integer_expr(denominator)}, 0)"
    magnitude = f"(2 * abs({numerator}) * {10**places} + abs({denominator})) // (2 * abs({denominator}))"
    scale_factor = f"{10**-places:.{places}f}"
    return f"(CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(28,0)) * {scale_factor})"


def _format_decimal_expr(value: str, prefix: str, suffix: str) -> str:
    hundredths = f"CAST(abs({value}) * 100 AS HUGEINT)"
    return (
        f"(if({value} < 0, '-', '') || '{prefix}' || format('{{:,}}', {hundredths} // 100)"
        f" || '.' || lpad(({hundredths} % 100)::VARCHAR, 2, '0') || '{suffix}')"
    )


def format_currency_expr(amount: str, denominator: str = "1") -> str:
    """Build SQL that formats ``amount / denominator`` as currency, e.g. ``-$1,234.57``."""
    return _format_decimal_expr(rounded_divide_expr(amount, denominator, 2), "$", "")


def format_percent_expr(numerator: str, denominator: str = "1") -> str:
    """Build SQL that formats ``numerator / denominator`` as a percentage, e.g. ``1,100.00%``."""
    return _format_decimal_expr(
        f"({rounded_divide_expr(numerator, denominator, 4)} * 100)", "", "%"
    )


def label_lookup_expr(index: str, label_names: Sequence[str]) -> str:
    """Build SQL that looks up a label by its 1-based index."""
    return f"{list(label_names)}[{index}]"


def rank_score_expr(measure: str) -> str:
    """Build SQL for the percent rank of ``measure`` (0-100), rounded to two decimal places."""
    numerator = f"100 * (rank() OVER (ORDER BY {measure} NULLS FIRST) - 1)"
    return f"coalesce({rounded_divide_expr(numerator, 'count(*) OVER () - 1', 2)}, 0)::DECIMAL(5,2)"


TERRITORY_LABEL_EXPR = "territory_name || ' ' || country_code"
CUSTOMER_TYPE_EXPR = f"if(store_id IS NULL, '{labels.CONSUMER}', '{labels.BUSINESS}')"

SOLD_LINES_CTE = """
sold_lines AS (
    SELECT * FROM order_lines
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id))"""

ACCOUNTS_CTE = f"""
account_orders AS (
    SELECT sales_orders.*, store_id, {TERRITORY_LABEL_EXPR} AS territory
    FROM sales_orders JOIN customers USING (customer_id) JOIN territories USING (territory_id)),
accounts AS (
    SELECT customer_id, territory, store_id, {CUSTOMER_TYPE_EXPR} AS customer_type,
           count(*) AS order_count, sum(total_due) AS total_revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM account_orders GROUP BY customer_id, territory, store_id)"""


def build_segments_cte(cutoff_dates: Sequence[object], counted: str) -> str:
    """Build the ``segments`` CTE, with one row per account and cutoff date.

    Only orders matching the SQL predicate ``counted`` are included.
    """
    return f"""{ACCOUNTS_CTE},
figures AS (
    SELECT cut_off, customer_id, territory, {CUSTOMER_TYPE_EXPR} AS customer_type,
           count(*) AS order_count, sum(total_due) AS total_revenue,
           max(order_date) AS last_order_date
    FROM (SELECT *, unnest({[str(cutoff) for cutoff in cutoff_dates]})::DATE AS cut_off FROM account_orders)
    WHERE {counted} GROUP BY cut_off, customer_id, territory, store_id),
tertiles AS (
    SELECT *,
        ntile(3) OVER (PARTITION BY cut_off ORDER BY total_revenue, customer_id, territory) AS r,
        ntile(3) OVER (PARTITION BY cut_off ORDER BY order_count, customer_id, territory) AS f
    FROM figures),
segments AS (
    SELECT tertiles.*, coalesce(earned, if(datediff('month', last_order_date, cut_off) > 12,
                '{labels.AT_RISK}', '{labels.REQUIRES_ATTENTION}')) AS customer_segment
    FROM tertiles LEFT JOIN (VALUES
        (3, 3, '{labels.CHAMPIONS}'), (3, 2, '{labels.CHAMPIONS}'), (3, 1, '{labels.BIG_SPENDERS}'),
        (2, 3, '{labels.LOYAL}'), (1, 3, '{labels.PROMISING}')
    ) AS cells(r, f, earned) USING (r, f))"""


SEGMENTS_CTE = build_segments_cte([AS_OF], counted="true")


def build_growth_matrix_cte(annual_revenue_sql: str, cuts_from: str = "means") -> str:
    """Build the ``years``, ``means`` and ``matrix`` CTEs.

    ``annual_revenue_sql`` must return ``(id, order_year, revenue)``. The quadrant thresholds
    are the 75th percentiles of revenue and growth in the CTE named by ``cuts_from``.
    """
    quadrants = [labels.DOG, labels.QUESTION_MARK, labels.CASH_COW, labels.STAR]
    quadrant_index = (
        f"1 + (growth >= (SELECT quantile_cont(growth::DOUBLE, 0.75) FROM {cuts_from}))::INT"
        f" + 2 * (revenue >= (SELECT quantile_cont(revenue::DOUBLE, 0.75) FROM {cuts_from}))::INT"
    )
    return f"""
annual(id, order_year, revenue) AS ({annual_revenue_sql}),
years AS (
    SELECT id, order_year, revenue, {rounded_divide_expr("revenue - base", "base", 8)} AS growth
    FROM (SELECT *, lag(revenue) OVER (PARTITION BY id ORDER BY order_year) AS base FROM annual)
    WHERE base <> 0),
means AS (
    SELECT id, count(*) AS n, sum(years.revenue) AS revenue_sum, sum(years.growth) AS growth_sum,
           {safe_divide_expr("revenue_sum", "n")} AS revenue, {safe_divide_expr("growth_sum", "n")} AS growth
    FROM years GROUP BY id),
matrix AS (SELECT *, {label_lookup_expr(quadrant_index, quadrants)} AS classification FROM means)"""


CURRENT_ORDERS_CTE = """
valid_changes AS (
    SELECT DISTINCT * FROM order_changes
    WHERE change_type = 'delete' OR change_type IN ('insert', 'update')
        AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_due IS NOT NULL),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS change_count FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id)),
current_orders AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM sales_orders ANTI JOIN deciding USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, territory_id, order_date, total_due, change_id
    FROM deciding WHERE change_type <> 'delete')"""
