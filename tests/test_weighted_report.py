"""The receipts-weighted forecast report against sums taken row by row."""

import math
from collections import defaultdict
from shelfcast.plans import evaluation_jobs, forecasting
from shelfcast.sources.tables import read_table


def test_months_weigh_store_days_by_receipts(spark, sf_small):
    receipts = {(str(r.store_nbr), r.date): r.transactions
                for r in read_table(spark, sf_small, "store_traffic").collect()}
    months, skipped = defaultdict(list), defaultdict(int)
    for r in forecasting.store_split_rows(spark, sf_small).where("split = 'test'").collect():
        day = r.datetime.date() if hasattr(r.datetime, "date") else r.datetime
        month, weight = day.strftime("%Y-%m"), receipts.get((r.location_id, day)) or 0
        if weight > 0:
            months[month].append((weight, r.target, r.target - r.total_sales))
        else:
            skipped[month] += 1
    got = {r.month_year: r for r in
           evaluation_jobs.traffic_weighted_forecast_report(spark, sf_small).collect()}
    assert got.keys() == months.keys() | skipped.keys()
    for month, rows in months.items():
        r, total = got[month], sum(w for w, _, _ in rows)
        mse = sum(w * e * e for w, _, e in rows) / total
        mean = sum(w * y for w, y, _ in rows) / total
        spread = sum(w * (y - mean) ** 2 for w, y, _ in rows) / total
        assert (r.example_count, r.skipped_rows) == (len(rows), skipped[month])
        assert math.isclose(r.root_mean_squared_error, math.sqrt(mse))
        assert math.isclose(r.mean_on_target, mean * total / len(rows))
        if spread > 1e-9:
            assert math.isclose(r.r2_score, 1 - mse / spread, abs_tol=1e-9)
