from tablewright.cli import main
from tablewright.llm.jobs import JOBS


def test_corpus_job_writes_report(spark, data_dir, texts, tmp_path):
    main(
        ["license_report", "--data-dir", data_dir, "--result-dir", str(tmp_path)], JOBS
    )
    assert spark.read.parquet(str(tmp_path / "license_report")).count() == len(texts)
