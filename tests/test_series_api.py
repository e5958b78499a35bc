"""The observations API source, driven offline through file URLs."""

from __future__ import annotations

import json
import os

from rillet.plans import series as S
from rillet.sources.series_api import fetch_catalog_series


def test_fetches_one_response_per_series(spark, scratch):
    # Made-up API responses for the test, served from files.
    os.makedirs(os.path.join(scratch, "api"))
    good = {"observations": [{"date": "2020-01-01", "value": "1.5"},
                             {"date": "2020-02-01", "value": "."}]}
    with open(os.path.join(scratch, "api", "AAA.json"), "w") as fh:
        json.dump(good, fh)
    with open(os.path.join(scratch, "api", "BBB.json"), "w") as fh:
        fh.write('{"observations": [')
    catalog = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "series_id string")
    url = "file://" + os.path.join(scratch, "api", "{series_id}.json")
    landed = fetch_catalog_series(spark, catalog, url).cache()
    rows = {r.series_id: r for r in landed.collect()}
    assert set(rows) == {"AAA", "BBB", "CCC"}
    assert rows["CCC"].body is None
    status = {r.series_id: r.status for r in S.payload_classes(landed).collect()}
    assert status == {"AAA": "ok", "BBB": "malformed", "CCC": "malformed"}
    obs = S.valid_observations(landed).collect()
    assert [(r.series_id, str(r.obs_date), r.value) for r in obs] == [("AAA", "2020-01-01", 1.5)]
