"""DuckDB SQL fragments shared by the query modules."""

from __future__ import annotations

from orderloom.queries.feed import AS_OF

NOW_SQL = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"


def utc_sql(*columns: str) -> str:
    """Build a SELECT list converting columns to naive UTC timestamps in any session time zone."""
    return ", ".join(f"make_timestamp(epoch_us({name})) AS {name}" for name in columns)


def rounded_sql(scaled_amount: str, divisor: str = "1") -> str:
    """Build SQL that divides an amount by `divisor` and rounds half up to two decimal places.

    `scaled_amount` must evaluate to a non-negative amount scaled by 10^12. The result is unscaled.
    """
    return f"((2 * ({scaled_amount}) // ({divisor}) + 10000000000) // 20000000000 / 100.0)::DOUBLE"


def percentage_sql(numerator: str, denominator: str) -> str:
    return f"((20000 * ({numerator}) // nullif({denominator}, 0) + 1) // 2 / 100.0)::DOUBLE"


ORDER_TIME_SQL = r"""
    CASE WHEN regexp_full_match(order_timestamp,
                                '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
         THEN try_cast(order_timestamp AS TIMESTAMP)
         WHEN regexp_full_match(order_timestamp,
                                '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
         THEN make_timestamp(epoch_us(try_cast(order_timestamp AS TIMESTAMPTZ)))
    END"""

# Convert the amount to a fixed-point integer (scaled by 10^12) so sums and quotients are exact.
PICOS_SQL = (
    "(amount::VARCHAR::DECIMAL(24, 12) * 1000000000000::DECIMAL(13, 0))::HUGEINT"
)

VALID_SQL = "order_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0"

REASON_SQL = """
    CASE WHEN user_id IS NULL THEN 'NULL_USER_ID'
         WHEN amount <= 0 THEN 'INVALID_AMOUNT'
         WHEN order_id IS NULL THEN 'NULL_ORDER_ID'
    END"""

LAYERS_SQL = f"""
WITH bronze AS (
    SELECT * REPLACE ({utc_sql("ingestion_time", "file_modified_time", "processed_time")}),
           {ORDER_TIME_SQL} AS order_time, {PICOS_SQL} AS picos, {REASON_SQL} AS quarantine_reason
    FROM order_feed
), silver AS (
    SELECT *, order_time::DATE AS order_date,
           coalesce(ingestion_time > file_modified_time + INTERVAL 1 HOUR, false) AS is_late_data
    FROM bronze WHERE {VALID_SQL}
), quarantine AS (
    FROM bronze WHERE quarantine_reason IS NOT NULL
), deduped AS (
    FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY processed_time DESC, record_id DESC) = 1
), newest AS (
    FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_time DESC NULLS LAST, processed_time, record_id) = 1
)"""

CHANGES_SQL = f"""
WITH changes AS (
    SELECT DISTINCT * REPLACE ({utc_sql("order_timestamp", "processed_time")}) FROM order_changes
    WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
), versions AS (
    SELECT *, lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) AS end_at
    FROM (FROM changes
          QUALIFY (order_timestamp <= max(order_timestamp) OVER (
              PARTITION BY order_id ORDER BY processed_time, order_timestamp, change_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)
)"""
