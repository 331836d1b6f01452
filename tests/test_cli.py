"""The command line over CSV inputs: a stored run stopped and resumed, and one-session scoring."""

from __future__ import annotations

from riskline.__main__ import main
from riskline.operators.publish import read_published
from riskline.plans.layers import RAW_TABLES, Layout, completed_layers
from riskline.sources.tables import read_folder_table


def test_csv_run_resume_and_score(spark, tiny, tmp_path):
    raw = tmp_path / "raw"
    for name in RAW_TABLES:
        df = read_folder_table(spark, tiny, name)
        if name.startswith("txn"):
            df = df.drop("received_at")
        df.write.option("header", True).csv(str(raw / f"{name}.csv"))
    out = str(tmp_path / "run")
    assert main(["run", "--raw", str(raw), "--format", "csv", "--out", out, "--stop", "clean"]) == 0
    assert completed_layers(spark, Layout(out)) == ["ingest", "clean"]
    assert main(["resume", "--raw", str(raw), "--format", "csv", "--out", out]) == 0
    published = read_published(spark, Layout(out).published)
    assert main(["score", "--raw", str(raw), "--format", "csv", "--to", str(tmp_path / "s")]) == 0
    scored = read_published(spark, str(tmp_path / "s"))
    assert published.count() == scored.count() > 0
    assert published.where("fraud_probability < 0 OR fraud_probability > 1").count() == 0
