"""Test the edit distance bound on lines with a known number of edits."""

import random

import pytest
from pyspark.sql.functions import expr

from crestline.llm.edit_bounds import (
    LINES_PER_PANEL,
    find_candidate_pairs,
    with_segments,
)

LETTERS = "abcdefghijklmnopqrstuvw"


def add_typos(rng, line, num_edits):
    """Apply edits without lengthening the line, spacing them evenly to alter the most segments."""
    insertions = rng.randint(0, num_edits // 2)
    deletions = rng.randint(insertions, num_edits - insertions)
    typos = (
        ["{}x"] * insertions
        + ["x"] * (num_edits - insertions - deletions)
        + [""] * deletions
    )
    chars = list(line)
    for i, typo in enumerate(
        rng.choice([typos, typos[::-1], rng.sample(typos, num_edits)])
    ):
        position = i * len(line) // num_edits
        chars[position] = typo.format(chars[position])
    return "".join(chars)


@pytest.mark.parametrize("percent", [100, 80, 65])
def test_candidates_include_all_similar_pairs_with_few_false_positives(spark, percent):
    # The lines and typos are synthetic test data.
    rng = random.Random(percent)
    originals = ["".join(rng.choices(LETTERS, k=size)) for size in range(1, 1500, 7)]
    near_duplicates = [
        add_typos(rng, line, len(line) * (100 - percent) // 100) for line in originals
    ]

    def create_segmented_df(lines):
        rows = [(i, line, len(line), 0, 1000) for i, line in enumerate(lines)]
        df = spark.createDataFrame(
            rows, "id bigint, line string, size int, tile int, scale int"
        )
        max_edits = expr(f"size * {100 - percent} DIV 100")
        return with_segments(df, max_edits, percent / 100).repartitionById(2, "tile")

    candidates = {
        (row.id, row.panel * LINES_PER_PANEL + bit)
        for row in find_candidate_pairs(
            create_segmented_df(originals),
            create_segmented_df(near_duplicates),
            percent / 100,
        ).collect()
        for bit in range(LINES_PER_PANEL)
        if row.open >> bit & 1
    }
    assert candidates >= {(i, i) for i in range(len(originals))}
    assert sum(indexed_id < probe_id for probe_id, indexed_id in candidates) < len(
        originals
    )
