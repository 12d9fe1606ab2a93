"""The command line writes the feed and the quarantine table."""

from __future__ import annotations

from ledgerlens import session
from ledgerlens.__main__ import main
from ledgerlens.sources import csv_sink


def test_feed_and_quarantine_commands(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = session.fresh_folder(spark, "test-cli-feed")
    main(["feed", folder, out])
    feed = csv_sink.read_feed_csv(spark, out)
    ids = sorted(int(r["glean_id"]) for r in feed.select("glean_id").collect())
    assert ids == list(range(len(ids))) and len(ids) > 0
    bad = session.fresh_folder(spark, "test-cli-quarantine")
    main(["quarantine", folder, bad])
    assert spark.read.parquet(bad).count() > 0
