"""Store features as they were known when each forecast was due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features
from shelfcast.operators.point_in_time import day_versions, known_history
from shelfcast.plans.features import STORE_FEATURE_COLUMNS, load_records

#: A day's forecast is due at midnight, so many days later.
DUE_AFTER_DAYS = 2

POINT_IN_TIME_STORE_FEATURES_SQL = """
WITH records AS (
  SELECT DISTINCT id, date AS day, store_nbr, loaded_at, CASE WHEN isnan(unit_sales) THEN NULL ELSE unit_sales END AS units
  FROM store_sales WHERE store_nbr IS NOT NULL
), days AS (
  SELECT store_nbr, day, coalesce(sum(units::DECIMAL(28,10)), 0)::DOUBLE AS final_quantity FROM records GROUP BY ALL
), known AS (  -- every total again for each moment at which a forecast was due
  SELECT due.store_nbr, due.day AS due_day, r.day, coalesce(sum(r.units::DECIMAL(28,10)), 0)::DOUBLE AS quantity
  FROM days due JOIN records r
    ON r.store_nbr = due.store_nbr AND r.day <= due.day AND r.loaded_at < due.day + INTERVAL 2 DAY
  GROUP BY ALL
), series AS (
  SELECT *, lag(quantity, 1) OVER w AS lag_1, lag(quantity, 7) OVER w AS lag_7,
    avg(quantity) OVER (PARTITION BY store_nbr, due_day ORDER BY day ROWS 6 PRECEDING) AS rolling_mean_7
  FROM known WINDOW w AS (PARTITION BY store_nbr, due_day ORDER BY day)
)
SELECT s.day::TIMESTAMP AS datetime, s.store_nbr::VARCHAR AS location_id, quantity, isodow(s.day) - 1 AS day_of_week,
  month(s.day) AS month, (isodow(s.day) > 5)::BIGINT AS is_weekend, lag_1, lag_7, rolling_mean_7, final_quantity
FROM series s JOIN days USING (store_nbr, day)
WHERE s.day = due_day AND lag_7 IS NOT NULL
"""


def point_in_time_store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store features for training that never sees records which arrived after the forecast was due."""
    records = load_records(spark, tables_dir, ["id", "date", "store_nbr", "unit_sales", "loaded_at"])
    history = known_history(day_versions(records, DUE_AFTER_DAYS), rows=8)
    quantities = F.transform("known", lambda day: day["quantity"])
    total = F.aggregate(F.slice(quantities, 1, 7), F.lit(0.0), lambda summed, quantity: summed + quantity)
    rows = history.select(
        F.col("day").cast("timestamp_ntz").alias("datetime"), "location_id", quantities[0].alias("quantity"),
        quantities[1].alias("lag_1"), quantities[7].alias("lag_7"), (total / 7).alias("rolling_mean_7"), "final_quantity")
    return calendar_features(rows).select(*STORE_FEATURE_COLUMNS, "final_quantity")
