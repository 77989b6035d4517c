"""Target-encode the hashed tokens of class, id and role attributes using labeled pages.

There is no fixed vocabulary, so site-specific names and names in any language are learned the same
way. A token's *score* is the smoothed log ratio of the number of pages where it appears on a
content element to the number where it appears on boilerplate. Unseen tokens score zero.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from tablesweep.llm.html.dom import Page

# One (parent index, hashed tokens) pair per node of a page, in document order.
Outline = Sequence[tuple[int, Sequence[int]]]
_FOLDS = 4


def outline_of(page: Page) -> Outline:
    """Return each node's parent index and tokens, the only page data that name features need."""
    return [(node.parent, node.tokens) for node in page.nodes]


def fit_token_scores(
    labeled_outlines: Iterable[tuple[Outline, bytes]],
) -> dict[int, float]:
    """Compute token scores from outlines with one label byte per node (1 for content)."""
    page_counts = Counter()
    for outline, labels in labeled_outlines:
        page_counts.update(
            {
                (token, label)
                for (_, tokens), label in zip(outline, labels)
                for token in tokens
            }
        )
    return {
        token: math.log((page_counts[token, 1] + 1) / (page_counts[token, 0] + 1))
        for token, _ in page_counts
    }


def extract_name_features(
    outlines: Iterable[Outline], token_scores: Mapping[int, float]
) -> np.ndarray:
    """Return each node's min and max token score, its parent's min, and the min on its root path."""
    rows = []
    for outline in outlines:
        page_offset = len(rows)
        for parent, tokens in outline:
            scores = (
                sorted(token_scores.get(token, 0) for token in tokens)
                if tokens
                else [0]
            )
            parent_min, _, _, path_min = (
                rows[page_offset + parent] if parent >= 0 else (0, 0, 0, 0)
            )
            rows.append((scores[0], scores[-1], parent_min, min(scores[0], path_min)))
    return np.array(rows, np.float32).reshape(-1, 4)


def out_of_fold_features(
    labeled_outlines: Sequence[tuple[Outline, bytes]],
) -> np.ndarray:
    """Run :func:`extract_name_features` with out-of-fold token scores to avoid target leakage.

    Rare tokens then look the same in training as at inference, so the trees do not overfit to them.
    """
    scores_by_fold = [
        fit_token_scores(
            page
            for index, page in enumerate(labeled_outlines)
            if index % _FOLDS != fold
        )
        for fold in range(_FOLDS)
    ]
    indexed_outlines = enumerate(outline for outline, _ in labeled_outlines)
    return np.vstack(
        [
            extract_name_features([outline], scores_by_fold[i % _FOLDS])
            for i, outline in indexed_outlines
        ]
    )
