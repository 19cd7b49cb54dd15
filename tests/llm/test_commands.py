"""End-to-end tests that chain CLI commands as a user would. All texts and URLs are synthetic."""

import shlex
from itertools import count

import pytest
from pyspark.sql import DataFrame

from orderfeed import cli
from orderfeed.llm.commands import build_parser
from orderfeed.llm.plans import read_table
from orderfeed.sources.extracts import extract_path
from tests.build import values
from tests.llm.corpus import make_document, make_df, numbered, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command on a DataFrame and returns the output table."""
    paths = (str(tmp_path / f"table-{index}") for index in count())

    def run_command(command: str, df: DataFrame) -> DataFrame:
        input_path, output_path = next(paths), next(paths)
        df.write.parquet(input_path)
        args = build_parser().parse_args(
            [*shlex.split(command), input_path, "--to", output_path]
        )
        assert cli.execute(spark, args) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_chained_commands_produce_shards_and_sequences(spark, run):
    text = generate_text(1, 240)
    other_text = generate_text(2, 60)
    passage = "\n".join(text.splitlines()[:3])
    texts = [text, text.replace("\n", ""), f"{text} end", f"{passage}\n{other_text}"]
    deduped_df = run("remove-copies", make_df(spark, numbered(texts)))
    assert values(deduped_df, "doc_id") == [0, 2, 3]
    cleaned_df = run("remove-passages", run("remove-near-copies", deduped_df))
    assert dict(values(cleaned_df, "doc_id", "text")) == {0: text, 3: other_text}

    mixed_df = run(
        "mix-sources --weight web=1 --budget 2", run("add-fingerprints", cleaned_df)
    )
    assert values(mixed_df, "doc_id") == [0, 0, 3, 3]
    assert len(set(values(mixed_df, "fingerprint"))) == 2
    shards_df = run("make-shards --shards 2", mixed_df)
    # Copies of the long text exceed one shard's capacity; copies of the short text stay colocated.
    assert values(shards_df, "doc_id", "shard") == [(0, 0), (0, 1), (3, 0), (3, 0)]
    sequences_df = run("pack-sequences --documents 2 --end-id 7", mixed_df)
    assert sorted(sum(values(sequences_df, "doc_ids"), [])) == [0, 0, 3, 3]
    assert [ids[-4:] for ids in values(sequences_df, "ids")] == [b"\7\0\0\0"] * 2


def test_keep_languages_trains_on_separate_labelled_table(spark, run, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labelled_path = extract_path(sample_dir, "documents")
    filtered_df = run(
        f"keep-languages --labelled {labelled_path} --only en", docs_df.drop("lang")
    )
    actual_ids, english_ids = (
        set(values(df, "doc_id")) for df in (filtered_df, docs_df.filter("lang = 'en'"))
    )
    assert len(actual_ids ^ english_ids) < 0.05 * len(english_ids)


def test_filter_urls_applies_host_and_path_rules(spark, run):
    urls = [
        "http://a.test",
        "http://www.a.test/ok/1",
        "http://b.test/casino",
        "http://b.test/",
    ]
    pages_df = spark.createDataFrame(zip(urls), "url string")
    filtered_df = run("filter-urls --block A.test --allow a.test/ok/", pages_df)
    assert set(values(filtered_df, "url")) == {urls[1], urls[3]}


def test_format_chats_writes_loss_mask(spark, run):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    windows = run("format-chats", turns_df).select("text", "loss_spans").collect()
    assert windows == [("<s>[INST]Hi[/INST][OUT]Hello</s>", [(23, 5)])]


def test_existing_output_directory_is_not_overwritten(spark, tmp_path):
    table_path = str(tmp_path / "docs")
    make_df(spark, [make_document(1, "a"), make_document(2, "a")]).write.parquet(
        table_path
    )
    assert (
        cli.execute(
            spark,
            build_parser().parse_args(
                ["remove-copies", table_path, "--to", table_path]
            ),
        )
        == 1
    )
    assert spark.read.parquet(table_path).count() == 2
