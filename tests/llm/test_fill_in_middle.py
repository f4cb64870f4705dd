import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpora import documents, edge_case_rows


def reference_fill_in_middle(
    doc_id, text, unit="line", fim_percent=100, seed=7, sentinels=Sentinels()
):
    text, digest = (
        text or "",
        sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    *split_hashes, fim_hash, form_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or fim_hash % 100 >= fim_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    segments = [
        "".join(part)
        for part in (
            units[:middle_start],
            units[middle_start:middle_end],
            units[middle_end:],
        )
    ]
    prefix, middle, suffix = map(str.__add__, sentinels, segments)
    form, output = (
        ("spm", suffix + prefix + middle)
        if form_hash % 100 < 50
        else ("psm", prefix + suffix + middle)
    )
    return doc_id, len(units), form, len(segments[0]), len(segments[1]), output, text


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "unit": "character",
            "fim_percent": 70,
            "seed": 3,
            "sentinels": Sentinels("<P>", "«mid»", "§"),
        },
    ],
)
def test_outputs_match_reference_and_round_trip(spark, options):
    rng = random.Random(1)
    fragments = ["\n", "\n", "\r\n", "a", "é", "😀", "<", "P", "S>", "<M", " ", "word"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for i in range(-5, 1500)
    ]
    rows += [
        *edge_case_rows(rng),
        (9100, "a line\n" * 200_000),
        (9101, "a <M> b\n"),
        (9102, "\n"),
    ]
    outputs = fill_in_middle(documents(spark, rows), **options)
    restored = outputs.withColumn(
        "restored", restore_text(sentinels=options.get("sentinels", Sentinels()))
    )
    assert_rows(restored, [reference_fill_in_middle(*row, **options) for row in rows])
    assert "Exchange" not in physical_plan(restored)


def test_invalid_utf8_bytes_round_trip(spark):
    docs = spark.range(20).select(
        col("id").alias("doc_id"),
        lit(b"\x80a\n\xff\n\xc3").cast("string").alias("text"),
    )
    assert_rows(
        fill_in_middle(docs, "character").select(F.hex(restore_text())),
        [("80610AFF0AC3",)] * 20,
    )


def test_restore_returns_null_when_output_does_not_match_form(spark):
    cases = {
        ("<S>c<P>a<M>b", "spm"): "abc",
        ("<S>c<P>a<M>b", "psm"): None,
        ("<P>a<M>b", "psm"): None,
        ("x<P>a<S>c<M>b", "psm"): None,
        ("<P>a<S>c<M>b", None): None,
        (None, "plain"): "",
    }
    outputs = documents(spark, cases, "output string, form string")
    assert_rows(
        outputs.select("output", "form", restore_text()),
        [(*case, text) for case, text in cases.items()],
    )


def test_handles_empty_input_and_rejects_invalid_options(spark):
    empty_df = documents(spark, [])
    assert fill_in_middle(empty_df).select(restore_text()).collect() == []
    for sentinels in (
        Sentinels("aa"),
        Sentinels("<S>"),
        Sentinels("x<"),
        Sentinels(""),
    ):
        with pytest.raises(ValueError, match="overlap"):
            fill_in_middle(empty_df, sentinels=sentinels)
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(empty_df, "word")
