import pytest

from orderloom.llm.__main__ import main
from tests.llm.support import generate_text
from tests.llm.test_pipeline import TOKEN, export


def test_jobs_can_be_chained_via_output_directories(spark, tmp_path):
    texts = [generate_text(1, 40), generate_text(1, 40), f'token = "{TOKEN}"']
    raw_dir = export(
        spark, tmp_path, [(n, text, "en", "web", 0) for n, text in enumerate(texts)], []
    )
    main(["dedup", raw_dir, f"{tmp_path}/distinct/documents.parquet", "--words", "3"])
    main(["redact", f"{tmp_path}/distinct", f"{tmp_path}/clean/documents.parquet"])
    clean_df = spark.read.parquet(f"{tmp_path}/clean/documents.parquet").select(
        "doc_id", "text"
    )
    assert sorted(clean_df.collect()) == [(0, texts[0]), (2, 'token = "[REDACTED]"')]

    main(["pack", f"{tmp_path}/clean", f"{tmp_path}/sequences", "--capacity", "16"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert max(sum(piece.length for piece in row.pieces) for row in sequences) == 16


def test_mix_applies_weights_and_does_not_overwrite_output(spark, tmp_path):
    rows = [
        (n, generate_text(n, 5), "en", ("web", "books")[n % 2], 0) for n in range(20)
    ]
    args = ["mix", export(spark, tmp_path, rows, []), f"{tmp_path}/mix"]
    main([*args, "--weights", '{"books": 1}'])
    with pytest.raises(SystemExit):
        main(args)
    assert {row.source for row in spark.read.parquet(f"{tmp_path}/mix").collect()} == {
        "books"
    }
