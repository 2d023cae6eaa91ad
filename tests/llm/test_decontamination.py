import random

import pyarrow as pa
import pytest

from tests.llm.plain import tokenize_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm.decontamination import find_contamination


def benchmark(spark, items):
    ids, texts = zip(*items) if items else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def find_contamination_brute_force(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(("window", "max_bytes"), [(13, 10**6), (6, 10**6), (7, 150)])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, window, max_bytes
):
    rng = random.Random(window)

    def sample_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        (2, sample_text(30)),
        (10, sample_text(14)),
        (10, sample_text(13)),
        (None, sample_text(20)),
        (4, sample_text(5)),
        (5, None),
        (6, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(sample_text(rng.randint(1, 200)) for _ in range(60)),
        sample_text(30_000),
        items[0][1],
        items[0][1],
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "contamination", "item_id", "doc", "new"
    )
    result_df = find_contamination(
        docs, benchmark(spark, items * 2), window, max_automaton_bytes=max_bytes
    )
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in column(result_df, "contamination")
    ]
    assert actual == [
        find_contamination_brute_force(text, items, window) for text in texts
    ]
    assert set(result_df.columns) == set(docs.columns)


def test_passage_offsets_index_original_text_and_ngrams_do_not_span_fields(spark):
    benchmark_df = spark.sql(
        "SELECT 'q1' AS item_id, 'Wie groß ist Köln?' AS question, 'Sehr groß' AS answer"
    )
    text = "😀 Ähm...  WIE   groß, ist\nKöln!! Na, sehr-groß."
    (actual,) = column(
        find_contamination(
            documents(spark, [text]), benchmark_df, item_texts=["question", "answer"]
        ),
        "contamination",
    )
    assert [text[span["start"] : span["end"]] for span in actual["passages"]] == [
        "WIE   groß, ist\nKöln",
        "sehr-groß",
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(1, 13, "de")
    docs = documents(
        spark,
        [
            f"{item} {generate_text(2, 247)}",
            f"{item} {generate_text(2, 248)}",
            item.rpartition(" ")[0],
            None,
        ],
    )
    actual = column(
        find_contamination(docs, benchmark(spark, [(1, item)])), "contamination"
    )
    assert [row["contaminated"] for row in actual] == [True, False, False, False]


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    (actual,) = column(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        "contamination",
    )
    assert (actual["n_words"], actual["n_hit"]) == (2, 0)
