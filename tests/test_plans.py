"""Physical plans: filters reach the scan and the audience jobs stay in the JVM."""

import contextlib
import io
import os

from tvpulse.plans import audience

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_window_and_type_filters_reach_the_scan(spark, data_dir):
    df = audience.qualified_views(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(df)
    scan = next(block for block in text.split("\n\n") if "watch_log.parquet" in block)
    assert "GreaterThanOrEqual(utc_time,2026-05-02-15)" in scan
    assert "LessThanOrEqual(utc_time,2026-05-31-14)" in scan
    assert "In(media_type, [CHANNEL,EPISODE,MOVIE])" in scan
    assert "dt:" not in scan.split("ReadSchema:")[1]


def test_audience_report_runs_without_python(spark, data_dir):
    rows = audience.profile_rows(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(rows)
    assert not any(node in text for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in text


def test_the_report_reads_the_watch_log_once(spark, data_dir, monkeypatch):
    from tvpulse.operators import audience as A

    written = []
    whole = A.materialize
    monkeypatch.setattr(A, "materialize", lambda df, name: written.append(plan_text(df)) or whole(df, name))
    for as_of in (audience.REPORT_DATE, [audience.REPORT_DATE, audience.REPORT_DATE.replace(day=30)]):
        rows = audience.profile_rows(spark, os.path.join(data_dir, "sf0.01"), as_of)
        assert "watch_log.parquet" not in plan_text(rows)
    assert len(written) == 2 and all("watch_log.parquet" in text for text in written)
