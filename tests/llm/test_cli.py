from quayline.llm import queries
from quayline.llm.cli import main
from quayline.llm.corpus import tokenizer_path
from quayline.llm.token_files import TokenFiles
from tests.support import data_folder


def test_query_shard_and_tokenize_end_to_end(spark, tmp_path):
    main(
        f"query deduplicated_lines --data {data_folder('sf0.001')} --output {tmp_path}/docs".split()
    )
    main(
        f"shard --documents {tmp_path}/docs --shards 3 --output {tmp_path}/shards".split()
    )
    tokenizer_args = (
        f"--tokenizer {tokenizer_path(queries.WORD_TOKENIZER_FILE)} --end-id 7"
    )
    main(
        f"tokenize --documents {tmp_path}/shards --shards 2 {tokenizer_args} --output {tmp_path}/tokens".split()
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert TokenFiles.open(f"{tmp_path}/tokens").get(5)[-1] == 7
