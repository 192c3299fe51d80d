"""End-to-end CLI tests. The pages, email address and password are synthetic."""

import pytest

from spokehouse.llm.cli.commands import main
from tests.helpers import assert_rows_equal
from tests.llm.corpus import generate_text


def test_full_pipeline_converts_pages_to_shards(spark, tmp_path):
    def write_table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    item = generate_text("item", 30)
    clean_texts = [generate_text(seed) for seed in range(5)]
    sensitive_text = (
        f"{generate_text(7)} Write to a@mail.example with password=Jd93nVq0sP now."
    )
    texts = [
        *clean_texts,
        sensitive_text,
        clean_texts[0],
        f"{clean_texts[1]} More.",
        f"{generate_text(8)} {item}",
        "Too short.",
    ]
    pages = [
        (n, f"http://a.example/{n}", f"<nav>Home</nav><p>{t}")
        for n, t in enumerate(texts)
    ]
    steps = {
        "archive": [],
        "unpack": [],
        "extract": [],
        "clean": ["--min-words", "30", "--navigation-labels", "home", "shop"],
        "score": [
            "--labels",
            write_table("labels", [(0, 1), (2, 0)], "doc_id bigint, quality int"),
        ],
        "deduplicate": [],
        "decontaminate": [
            "--benchmark",
            write_table("items", [(1, item)], "item_id int, text string"),
        ],
        "redact": [],
        "sanitise": [],
        "mix": ["--target-bits", "1.5"],
        "shard": ["--shards", "3"],
    }
    current_path = write_table(
        "pages", pages, "page_id bigint, url string, html string"
    )
    for command, options in steps.items():
        main([command, current_path, str(tmp_path / command), *options])
        current_path = str(tmp_path / command)

    shards_df = spark.read.parquet(current_path)
    expected = enumerate(
        [*clean_texts, f"{generate_text(7)} Write to [email] with [secret] now."]
    )
    assert_rows_equal(shards_df.select("doc_id", "text"), expected)
    assert_rows_equal(
        shards_df.groupBy("source", "shard").count(),
        [("a.example", n, 2) for n in range(3)],
    )


@pytest.mark.parametrize(
    ("shards", "complaint"), [("0", "usable ring"), ("2", "exists already")]
)
def test_invalid_arguments_fail_fast(spark, tmp_path, capsys, shards, complaint):
    with pytest.raises(SystemExit):
        main(["shard", "nowhere", str(tmp_path), "--shards", shards])
    assert complaint in capsys.readouterr().err
