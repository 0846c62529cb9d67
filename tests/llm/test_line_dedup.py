import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from outreach.llm import queries
from outreach.llm.line_dedup import MIN_BLOCK_CHARS, dedup_lines, drop_repeated_lines
from outreach.llm.patience import align
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support.compare import rows

A, B, C, D, E = (generate_text(seed, 10) for seed in "abcde")


def run_dedup_lines(spark, *texts):
    docs_df = documents(spark, ["\n".join(lines) for lines in texts])
    return [row[1].split("\n") for row in rows(dedup_lines(docs_df))]


def brute_force_dedup_lines(*texts):
    seen, result = set(), []
    for lines in texts:
        blocks = {
            (start, end): tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        duplicate_indices = {
            i for span, block in blocks.items() if block in seen for i in range(*span)
        }
        result.append(
            [line for i, line in enumerate(lines) if i not in duplicate_indices] or [""]
        )
        seen.update(
            block
            for block in blocks.values()
            if sum(map(len, block)) >= MIN_BLOCK_CHARS
        )
    return result


@settings(deadline=None)
@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_equal_items_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    for indices in zip(*pairs, strict=True):
        assert list(indices) == sorted(set(indices))
    assert align(left, left) == [(i, i) for i in range(len(left))]


def test_align_anchors_on_unique_items():
    assert align("x..ab.y", "zab...w") == [(3, 1), (4, 2), (5, 3)]


def test_removes_duplicate_blocks_from_later_documents_and_keeps_coincidental_matches(
    spark,
):
    poem = ["roses are red", "violets are blue", "sugar is sweet", "and so are you"]
    texts = [
        ["Title", A, "Yes.", B, "The end", *poem, C, C],
        [D, "Title", f"  {A}\r", "", "Yes.", B, "Own words"],
        ["Yes.", E, "The end", "roses are red"],
        ["Moved", B, "and", A, "doubled", A],
        ["A poem", *poem],
    ]
    assert run_dedup_lines(spark, *texts) == [
        texts[0],
        [D, "Own words"],
        texts[2],
        ["Moved", "and", "doubled"],
        ["A poem"],
    ]


def test_keeps_common_passage_only_in_first_document(spark):
    texts = [[generate_text(seed, 8), A, B] for seed in range(3000)]
    assert run_dedup_lines(spark, *texts) == [
        texts[0],
        *(lines[:1] for lines in texts[1:]),
    ]


def test_removes_whole_block_when_its_long_line_first_occurs_in_different_context(
    spark,
):
    texts = [[A, B], [C, A, "The end"], [D, A, "The end"], ["Yes.", E], [E, "Yes."]]
    assert run_dedup_lines(spark, *texts) == [
        [A, B],
        [C, "The end"],
        [D],
        ["Yes.", E],
        ["Yes."],
    ]


def test_matches_brute_force_on_frequent_lines_and_repetitive_duplicates(spark):
    rng = random.Random(1)
    line_pool = [
        A,
        A,
        B,
        "-",
        "Yes.",
        "The end",
        "roses are red",
        "All rights reserved.",
    ]
    repetitive_lines = [*[C] * 9, "Yes.", *[C] * 9, "The end"]
    texts = [
        repetitive_lines,
        repetitive_lines,
        *(rng.choices(line_pool, k=rng.randint(1, 16)) for _ in range(400)),
    ]
    assert run_dedup_lines(spark, *texts) == brute_force_dedup_lines(*texts)


def test_query_removes_long_duplicate_lines_and_keeps_new_lines(
    spark, corpus, corpus_dir
):
    seen = set()
    result = rows(queries.deduplicated_lines(spark, corpus_dir))
    texts = corpus["text"].to_pylist()
    for text, (_, deduped_text, n_lines, n_removed_lines, n_removed_chars) in zip(
        texts, result, strict=True
    ):
        before, after = (
            [line.strip() for line in (t or "").split("\n")]
            for t in (text, deduped_text)
        )
        new_lines = [line for line in before if line and line not in seen]
        assert [line for line in after if line and line not in seen] == new_lines
        assert all(len(line) < MIN_BLOCK_CHARS for line in after if line in seen)
        assert n_removed_chars == len(text or "") - len(deduped_text or "")
        assert not deduped_text or (n_lines, n_lines - n_removed_lines) == (
            len(before),
            len(after),
        )
        seen.update(before)


def test_handles_edge_case_rows(spark):
    lines = [f"{number} {A}" for number in range(100_000)]
    long_text = "\n".join(lines)
    shuffled_text = "\n".join([D, *random.Random(1).sample(lines, len(lines))])
    input_rows = [
        (None, A),
        (1, None),
        (2, ""),
        *[(3, f"{A}\n{B}")] * 2,
        (4, f"{B}\n\n"),
    ]
    docs_df = documents(
        spark, [*input_rows, (5, long_text), (6, shuffled_text)]
    ).selectExpr("*", "0L AS n_chars")
    deduped_df = drop_repeated_lines(with_clashing_columns(docs_df))
    assert deduped_df.dtypes == with_clashing_columns(docs_df).dtypes
    expected = [(None, A), (1, None), (2, ""), (3, B), (3, B), (5, long_text), (6, D)]
    assert [row[:3] for row in rows(deduped_df)] == [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert dedup_lines(documents(spark, [])).isEmpty()
