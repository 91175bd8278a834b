import corpus_pipeline
from goalmouth.session import create_literal_df
from tests.llm.support import crc32, documents, reference_token_ids, make_prose
from tests.support import values


def write_corpus(spark, data_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(
        spark, benchmark_rows, item_id="bigint", text="string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_remainder_is_packed(spark, tmp_path):
    clean = [(doc_id, make_prose(1500, doc_id)) for doc_id in range(8)]
    benchmark_text = make_prose(30, 99)
    low_quality = [
        (10, None),
        (11, ""),
        (12, "buy now " * 100),
        (13, make_prose(300, 13).replace(" ", "$$$ ")),
    ]
    duplicates = [clean[0], (20, clean[1][1]), (21, clean[2][1] + " more")]
    contaminated = [
        (30, f"{make_prose(200, 30)} {benchmark_text} {make_prose(200, 31)}")
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        (clean + duplicates + contaminated, clean + contaminated, clean),
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        filtered_df = spark.read.parquet(f"{data_dir}/{name}")
        assert filtered_df.dtypes == docs_df.dtypes and sorted(
            values(filtered_df, "doc_id", "text")
        ) == sorted(expected)
        docs_df = filtered_df

    expected_ids = [
        token_ids + [0]
        for token_ids in reference_token_ids(
            "byte_bpe_50k.json", [text for _, text in clean]
        )
    ]
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, expected_ids))
    assert all(
        piece.ids_crc32
        == crc32(expected_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_returns_no_pieces_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        values(
            corpus_pipeline.run(
                spark, write_corpus(spark, tmp_path, [(None, None, None, None)], [])
            )
        )
        == []
    )
