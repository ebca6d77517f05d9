from datetime import datetime

from conftest import rows_of
from fixtures import aliases, catalog, site_records
from plantsift.operators import matching, profiles
from plantsift.sources.tables import SCHEMAS
from plantsift.streaming import requests as stream


def test_a_batch_that_runs_again_is_read_once(spark, tmp_path):
    names = ["Cooler", "cooler ", None, "nothing known", "Cooler", "Heater"]
    asked = spark.createDataFrame([(k, datetime(2024, 1, 1), "A", n) for k, n in enumerate(names)], SCHEMAS["assessment_requests"])
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    asked.repartition(2).write.parquet(inbox)
    shares = profiles.build_profiles(site_records(spark), catalog(spark)).checkpoint()
    # A new checkpoint makes the second run repeat every batch, as after a stop before its commit.
    for checkpoint in ("first", "second"):
        stream.start_request_stream(
            stream.read_request_stream(spark, inbox), catalog(spark), aliases(spark), shares, out, str(tmp_path / checkpoint)
        ).awaitTermination()
    expected = matching.score_requests(asked, catalog(spark), aliases(spark), shares)
    got = stream.scored_requests(spark, out)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)
