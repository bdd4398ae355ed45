"""Synthetic text data and reference implementations for the tests."""

import random
from itertools import combinations

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "sort_id",
    "node_id",
    "size",
    "lines",
    "places",
    "score",
    "ids",
    "found",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "!!! 123 ...",
    "It's O'Neil's   42nd café,\r\nisn't it?\n\n\nYes.",
    "e\u0301 ΟΔΥΣΣΕΥΣ İstanbul ǅ ß \u00a0 x\u2003 y\u3000 z\u0085 w\u001c v \u180e u",
    "日本語のテキスト 😀👍🏽 हिन्दी \x00 \ufffd",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|>\n<|ENDOFTEXT|>",
    "a" * 3_001 + " " + "ab" * 700,
]


def words(count: int, seed: object) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    original_words: list[str], n_edits: int, seed: object
) -> list[str]:
    """Return a copy of ``original_words`` with random substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    result = list(original_words)
    for word in words(n_edits, ("edit", seed)):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice([[word], [], [word, result[index]]])
    return result


def with_conflicting_columns(df):
    """Add columns with conflicting names and an unorderable map column, none of which may affect an operator."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS unordered",
    )


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    roots = {node: node for node in nodes}
    for src, dst in combinations(roots, 2):
        if roots[src] != roots[dst] and has_edge(src, dst):
            new_root, old_root = sorted((roots[src], roots[dst]))
            roots.update(
                {node: new_root for node, root in roots.items() if root == old_root}
            )
    return roots


def lcs_length(left, right) -> int:
    """Return the length of the longest common subsequence, evaluating the full dynamic programming table."""
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]
