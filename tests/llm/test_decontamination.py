import itertools
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_words,
    sample_rows,
    substitute_words,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir
from tillroll.llm import decontamination
from tillroll.llm import documents as document_joins
from tillroll.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tillroll.llm.queries import benchmark_contamination
from tillroll.sources.tables import small_table


def make_benchmark_df(spark, rows):
    return small_table(spark, rows, "item_id bigint, text string")


def test_matching_tolerates_at_most_two_substitutions(spark):
    words = random_words(13, 1)
    edits = [
        positions
        for n in range(4)
        for positions in itertools.combinations(range(13), n)
    ]
    docs = make_documents_df(
        spark, enumerate(substitute_words(words, positions) for positions in edits)
    )
    flags = flag_contaminated(docs, make_benchmark_df(spark, [(0, " ".join(words))]))
    expected = enumerate(len(positions) <= 2 for positions in edits)
    assert_rows(flags.select("doc_id", "contaminated"), expected)


def test_finds_overlaps_ignoring_case_and_punctuation(spark):
    words = random_words(40, 2)
    filler = random_words(200_000, 3)
    texts = [
        ",\n".join(words).upper(),
        " ".join(filler + words[5:25]),
        " ".join(words[:10] + filler[:9]),
        " ".join(words[:11] + filler[:4]) + " " + substitute_words(words, [7, 20, 33]),
    ]
    benchmark = make_benchmark_df(spark, [(8, " ".join(words))])
    overlaps = find_overlaps(make_documents_df(spark, enumerate(texts)), benchmark)
    assert "Python" not in get_executed_plan(overlaps)
    expected = [
        (0, 8, 0, 40, 0),
        (1, 8, 200_000, 200_020, 5),
        (3, 8, 0, 11, 0),
        (3, 8, 15, 55, 0),
    ]
    assert_rows(overlaps.drop("key"), expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_edge_cases_and_column_name_collisions(spark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
        monkeypatch.setattr(document_joins, "MAX_BROADCAST_KEYS", 0)
    short = " ".join(random_words(8, 4))
    too_short = " ".join(random_words(6, 5))
    benchmark = make_benchmark_df(
        spark, [(None, short), (None, short), (1, too_short), (2, None), (3, "")]
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, too_short),
        (5, substitute_words(short.split(), [4])),
    ]
    rows = clean_rows + [(None, short), (5, f"so {short}!")] + [(6, short)] * 150
    extra_columns = "key _key seed tokens position n_items"
    df = with_extra_columns(make_documents_df(spark, rows), extra_columns)
    decontaminated = drop_contaminated(df, with_extra_columns(benchmark, extra_columns))
    assert_rows(decontaminated, [(*row, *extra_columns.split()) for row in clean_rows])
    flags = flag_contaminated(df, benchmark)
    assert flags.filter("n_items = 1 AND longest_overlap = 8").count() == 152


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "a " * 20)])
    benchmark = make_benchmark_df(spark, [(1, "a " * 20)])
    assert_rows(flag_contaminated(docs, benchmark.limit(0)), [(1, False, 0, 0)])
    assert_rows(flag_contaminated(docs.limit(0), benchmark), [])


def test_sample_documents_match_brute_force(spark):
    word_positions = defaultdict(list)
    for item in sample_rows("benchmark"):
        for pos, word in enumerate(re.findall(r"[^\W_]+", item["text"].lower())):
            word_positions[word].append((item["item_id"], pos))

    def build_expected_row(doc):
        diagonals = defaultdict(list)
        for pos, word in enumerate(re.findall(r"[^\W_]+", doc["text"].lower())):
            for item_id, item_pos in word_positions.get(word, ()):
                diagonals[item_id, pos - item_pos].append(pos)
        matched_items = {
            item_id
            for (item_id, _), positions in diagonals.items()
            if any(last - first < 13 for first, last in zip(positions, positions[10:]))
        }
        return doc["doc_id"], bool(matched_items), len(matched_items)

    expected = list(map(build_expected_row, sample_rows("documents")))
    assert any(contaminated for _, contaminated, _ in expected)
    result = benchmark_contamination(spark, sample_data_dir("sf0.01"))
    assert_rows(result.drop("longest_overlap"), expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))
