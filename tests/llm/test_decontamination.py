"""Test benchmark leak detection against brute-force alignment. Passages are corrupted on purpose."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starcast.llm import decontamination
from starcast.llm.decontamination import MatchRule, PassageFinder
from starcast.sources.tables import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def reference_edit_distances(item, text):
    """Yield the minimum edit distances between substrings of `item` and any substring of `text`.

    Uses unbanded alignment. Yields one array per substring length, starting at 1, indexed by the
    start offset in `item`.
    """
    item_codes, text_codes = (np.array(list(map(ord, s)), int) for s in (item, text))
    positions = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item) + 1, len(positions)), np.int16)
    for length in range(1, len(item) + 1):
        prev_costs, costs = costs[:-1], costs[:-1] + 1
        mismatches = text_codes != item_codes[length - 1 :, None]
        costs[:, 1:] = np.minimum(costs[:, 1:], prev_costs[:, :-1] + mismatches)
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        yield costs.min(axis=1)


def find_leaks_brute_force(docs, items, rule):
    for item_id, item in items:
        item = normalise_text(item)
        for doc_id, text in docs if len(item) >= rule.min_chars else ():
            shortest_matches, lengths = {}, range(1, 2 * rule.passage_chars)
            for length, edits in zip(
                lengths, reference_edit_distances(item, normalise_text(text))
            ):
                if edits.min() > 2 * rule.passage_chars * rule.edit_rate:
                    break
                if length >= min(len(item), rule.passage_chars):
                    for start in np.flatnonzero(
                        edits <= length * rule.edit_rate + 1e-9
                    ).tolist():
                        shortest_matches.setdefault(start, (length, int(edits[start])))
            yield from (
                (doc_id, item_id, start, *match)
                for start, match in shortest_matches.items()
            )


def find_contaminated_indices(item, texts):
    finder = PassageFinder(np.arange(1), [item], MatchRule())
    return {
        n
        for batch in finder.matches(np.arange(len(texts)), texts)
        for n in batch[0].tolist()
    }


def apply_random_edits(rng, text, n_edits, alphabet="abcdefgh"):
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("seed", range(12))
def test_filter_has_no_false_negatives_on_small_alphabet(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_PER_STEP", 3000)
    rng = random.Random(seed)
    rule = MatchRule(
        rng.choice([0, 0.1, 0.25]), rng.choice([12, 30]), 4, q=rng.choice([3, 8])
    )
    items = ["".join(rng.choices("abcd ", k=rng.randint(0, 70))) for _ in range(8)] + [
        "a" * 25
    ]
    texts = [
        "".join(rng.choices("abcd ", k=rng.choice([0, 0, 40])))
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, 8), "ab")
        + "".join(rng.choices("abcd ", k=rng.choice([0, 0, 40])))
        for _ in range(40)
    ]
    actual = {}
    for columns in PassageFinder(np.arange(9), items, rule).matches(
        np.arange(40), texts
    ):
        for leak in zip(*(column.tolist() for column in columns)):
            actual[leak[:3]] = min(leak[3:], actual.get(leak[:3], leak[3:]))
    expected = find_leaks_brute_force(list(enumerate(texts)), enumerate(items), rule)
    assert actual == {leak[:3]: leak[3:] for leak in expected}


@pytest.mark.parametrize("item_chars", [81, 159, 400])
@pytest.mark.parametrize("n_edits", [0, 8, 9])
def test_passage_within_edit_budget_is_found_at_every_offset(item_chars, n_edits):
    item = normalise_text(generate_text(random.Random(3), 200)).replace(" ", "")[
        :item_chars
    ]
    passages = [list(item[start : start + 80]) for start in range(item_chars - 79)]
    # Synthetic data: corrupt and pad the passages with digits, which never occur in the item.
    for passage in passages:
        passage[7 : 7 + 8 * n_edits : 8] = "0" * n_edits
    texts = [f"12345 {''.join(passage)} 67890" for passage in passages]
    assert find_contaminated_indices(item, texts) == (
        set(range(len(texts))) if n_edits <= 8 else set()
    )


def test_longer_passage_gets_larger_edit_budget_at_every_offset():
    item = normalise_text(generate_text(random.Random(4), 200)).replace(" ", "")[:300]
    # Synthetic data: every 80-character window of these passages has all 12 corrupted characters.
    texts = [item[n : n + 54] + "0" * 12 + item[n + 66 : n + 120] for n in range(181)]
    assert find_contaminated_indices(item, texts) == set(range(181))


@pytest.mark.parametrize("block_chars", [600, 10**6], ids=["in blocks", "at once"])
def test_leaks_match_brute_force_alignment(spark_at_scale, block_chars):
    rng = random.Random(1)
    items = [
        *enumerate(generate_text(rng, n) for n in (6, 20, 45, 70, 70)),
        (7, "yes"),
        (8, None),
        (9, ""),
    ]
    edited_items = [
        apply_random_edits(rng, rng.choice(items[:5])[1], rng.randint(0, 40))
        for _ in range(30)
    ]
    texts = [
        f"{generate_text(rng, 20)} {text.upper()} yes {generate_text(rng, 9)}"
        for text in edited_items
    ]
    docs = list(
        enumerate(
            [*texts, items[3][1][100:280], generate_text(rng, 200), *EDGE_CASE_TEXTS]
        )
    )
    leaks = decontamination.find_contamination(
        create_documents_df(spark_at_scale, [*docs, docs[0], (None, items[1][1])]),
        create_benchmark_df(spark_at_scale, [*items, items[2], (None, texts[0])]),
        block_chars=block_chars,
    )
    expected = list(find_leaks_brute_force(docs, items, MatchRule()))
    assert {30} < {leak[0] for leak in expected} < set(range(31))
    assert_same_rows(leaks, expected)


def test_leak_at_end_of_long_text_is_flagged_and_dropped(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30)
    filler = generate_text(rng, 150_000)
    docs = create_documents_df(
        spark, [(1, f"{filler} {item}"), (2, filler), (3, None), (None, "no id")]
    )
    leaks = decontamination.find_contamination(
        docs, create_benchmark_df(spark, [(6, item), (5, item)])
    )
    clean_flags = (False, 0, None, None)
    flags = decontamination.flag_contaminated(docs, leaks)
    assert_same_rows(flags, [(1, True, 2, 5, 0), (2, *clean_flags), (3, *clean_flags)])
    assert_same_rows(
        decontamination.drop_contaminated(docs, leaks), docs.where("doc_id > 1")
    )


def test_empty_tables_have_no_leaks(spark):
    text = "a sentence that is long enough to count"
    assert decontamination.find_contamination(
        create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, [])
    ).isEmpty()
    assert decontamination.find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, text)])
    ).isEmpty()


def test_rejects_edit_rate_that_matches_everything():
    with pytest.raises(ValueError, match="edit_rate"):
        MatchRule(edit_rate=1)
