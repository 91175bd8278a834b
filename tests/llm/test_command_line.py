from goalmouth.llm.__main__ import main
from goalmouth.llm.tokenizer import tokenizer_file
from tests.llm.support import unpack_token_ids, documents
from tests.support import values


def test_deduplicate_and_pack_commands_can_be_chained(spark, tmp_path):
    raw_path, deduplicated_path, packed_path = (
        str(tmp_path / name) for name in ("raw", "unique", "packed")
    )
    documents(spark, [(1, "a a."), (2, "A  a.")]).write.parquet(raw_path)
    main(["deduplicate", raw_path, deduplicated_path])
    main(
        [
            "pack",
            deduplicated_path,
            tokenizer_file("byte_bpe_50k.json"),
            packed_path,
            "--end-id",
            "50256",
        ]
    )
    assert [
        unpack_token_ids(ids) for ids in values(spark.read.parquet(packed_path), "ids")
    ] == [[64, 257, 13, 50256]]
