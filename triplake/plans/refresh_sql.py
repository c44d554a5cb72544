"""Reference SQL (DuckDB) for the jobs that change an existing lake, over the input tables."""

from __future__ import annotations

from triplake.plans.reference_sql import _TAXI_RAW

_KEY = "fleet, vendor_id, pickup_datetime, dropoff_datetime"
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _KEY.split(", "))
_CENTS = "CAST(SUM(CAST(ROUND({} * 100) AS BIGINT)) AS BIGINT)"


def fresh_gold(batches: str, start: str = "2023-01-01", end: str = "2023-06-01") -> str:
    """Gold of a fresh load of the batches that a condition on ``taxi_cut`` chooses."""
    return f"""
  SELECT {_KEY}, passenger_count, total_amount, batch_year, batch_month FROM taxi_cut
  WHERE ({batches}) AND pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY batch_year DESC, batch_month DESC,
    total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) = 1"""


_DEFAULT = "batch_year = 2023 AND batch_month BETWEEN 1 AND 5"
_PAIRS = f"""pairs AS (
  SELECT COALESCE(a.fleet, b.fleet) AS fleet, COALESCE(a.pickup_datetime, b.pickup_datetime) AS p,
         a.fleet IS NOT NULL AS in_a, b.fleet IS NOT NULL AS in_b, a.total_amount AS amount_a, b.total_amount AS amount_b,
         a.passenger_count IS DISTINCT FROM b.passenger_count OR a.total_amount IS DISTINCT FROM b.total_amount AS differ,
         b.batch_year, b.batch_month
  FROM a FULL JOIN b ON {_SAME})"""
_MONTHS = "fleet, CAST(year(p) AS BIGINT) AS pickup_year, CAST(month(p) AS BIGINT) AS pickup_month"
_COUNTS = "COUNT(*) FILTER (WHERE in_a) AS rows_before, COUNT(*) FILTER (WHERE in_b) AS rows_after"
_MONEY = f"{_CENTS.format('amount_a')} AS cents_before, {_CENTS.format('amount_b')} AS cents_after"

WITHDRAW_BATCH = f"""
WITH {_TAXI_RAW}, a AS ({fresh_gold(_DEFAULT)}),
b AS ({fresh_gold(_DEFAULT + " AND NOT (fleet = 'yellow' AND batch_month = 3)")}), {_PAIRS}
SELECT {_MONTHS}, {_COUNTS}, COUNT(*) FILTER (WHERE NOT in_b) AS removed,
       COUNT(*) FILTER (WHERE in_a AND in_b AND differ) AS reverted, {_MONEY}
FROM pairs GROUP BY 1, 2, 3
"""

WIDEN_GOLD_RANGE = f"""
WITH {_TAXI_RAW}, a AS ({fresh_gold(_DEFAULT)}),
b AS ({fresh_gold("batch_year * 100 + batch_month BETWEEN 202212 AND 202306", "2022-12-01", "2023-07-01")}), {_PAIRS}
SELECT {_MONTHS}, {_COUNTS},
       COUNT(*) FILTER (WHERE NOT in_a AND batch_year = 2023 AND batch_month <= 5) AS recovered, {_MONEY}
FROM pairs GROUP BY 1, 2, 3
"""

# Gold after three partial loads: of each key, the row that the last load to hold it has chosen.
_PARTIAL = " UNION ALL ".join(
    f"SELECT {run} AS run, * FROM ({fresh_gold(f'batch_year = 2023 AND batch_month IN ({months})')})"
    for run, months in enumerate(("1, 2, 3, 4", "1, 5", "2"))
)

GOLD_DRIFT_BY_HOUR = f"""
WITH {_TAXI_RAW}, runs AS ({_PARTIAL}),
a AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY run DESC) = 1),
b AS ({fresh_gold(_DEFAULT)}), {_PAIRS}
SELECT fleet, date_trunc('hour', p) AS pickup_hour, COUNT(*) FILTER (WHERE differ OR in_a <> in_b) AS differing_trips,
       COUNT(*) FILTER (WHERE in_a) AS stored_rows, COUNT(*) FILTER (WHERE in_b) AS fresh_rows,
       {_CENTS.format("amount_a")} AS stored_cents, {_CENTS.format("amount_b")} AS fresh_cents
FROM pairs GROUP BY 1, 2 HAVING differing_trips > 0
"""
