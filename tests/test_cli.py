"""The command line drives the same jobs."""

from __future__ import annotations

import json

from landfall.__main__ import main
from landfall.sinks.csv import read_landed


def test_batch_and_stream_from_an_archive(spark, sf001, scratch, capsys):
    archive = f"{sf001}/topic_records.parquet"
    assert main(["batch", "--archive", archive, "--topic", "support-notes", "--output", f"{scratch}/b"], spark) == 0
    batch = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(
        ["stream", "--archive", archive, "--topic", "support-notes", "--output", f"{scratch}/s", "--checkpoint", f"{scratch}/c", "--drain"],
        spark,
    ) == 0
    stream = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert batch["records"] == stream["records"] > 0
    assert read_landed(spark, f"{scratch}/b").count() == read_landed(spark, f"{scratch}/s").count()


def test_report(spark, sf001, scratch, capsys):
    assert main(["report", "duplicate_record_report", "--tables", sf001, "--output", scratch], spark) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["output"] == scratch
    rows = spark.read.parquet(scratch).collect()
    assert rows and all(r.copies > 1 for r in rows)


def test_open_ended_stream_stops_on_sigterm(spark, sf001, scratch, capsys):
    import os
    import signal
    import threading
    import time

    archive = f"{sf001}/topic_records.parquet"

    def stop_later():
        deadline = time.time() + 60
        while not spark.streams.active and time.time() < deadline:
            time.sleep(0.2)
        for q in spark.streams.active:
            q.processAllAvailable()
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=stop_later, daemon=True).start()
    args = ["stream", "--archive", archive, "--topic", "audit-trail", "--output", f"{scratch}/o", "--checkpoint", f"{scratch}/c", "--open-ended"]
    assert main(args, spark) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["records"] > 0
    assert not spark.streams.active


def test_batch_from_a_bucketed_archive_table(spark, sf001, scratch, capsys):
    import uuid

    from landfall.plans.tables import load
    from landfall.sources.archive import write_bucketed_archive

    table = f"archive_{uuid.uuid4().hex[:8]}"
    write_bucketed_archive(load(spark, sf001, "topic_records"), table, f"{scratch}/table", buckets=4)
    args = ["batch", "--table", table, "--archive", f"{scratch}/table", "--topic", "audit-trail", "--output", f"{scratch}/out"]
    assert main(args, spark) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["records"] > 0 and report["tombstones"] > 0
