"""Executor-side tile processing. A tile is one or two bounded sets of texts whose pairs are compared by one task.

Candidate pairs are materialized only within the task, in bounded batches. The task outputs one row per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadwright.llm.similarity.minhash import (
    SIGNATURE_LENGTH,
    CandidatePruner,
    compute_signatures,
)
from loadwright.llm.text.arrays import (
    GOLDEN_RATIO,
    expand_row_indices,
    hash_windows,
    mix,
    slice_by_size,
    run_offsets,
    run_starts,
)
from loadwright.llm.text.batches import (
    to_binary_column,
    factorize,
    raw_bytes,
    rebatch_by_size,
    rebatch_by_key,
)
from loadwright.llm.text.words import Tokenizer, TokenizedTexts

# A tile is either a self-join of its members (ALONE) or a cross join of its LEFT and RIGHT members.
ALONE, LEFT, RIGHT = range(3)
PAIRS_PER_BATCH = 1 << 16
MAX_MATRIX_CELLS = 1 << 21

SKETCH_SCHEMA = (
    "doc_id long, text_hash long, wording binary, shingles long, signature binary"
)
PARTNER_SCHEMA = "node long, partner_blocks array<long>"
LINK_SCHEMA = "node long, root long, linked long"
PAIR_SCHEMA = "left_id long, right_id long, jaccard double"


@dataclass(frozen=True)
class TileWorker:
    tokenizer: Tokenizer
    width: int
    threshold: float
    pruner: CandidatePruner

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's 128-bit token fingerprint (`wording`), number of `shingles` and MinHash `signature`."""
        for batch in rebatch_by_size(batches):
            tokens = self.tokenizer.split(batch["text"])
            shingles, offsets = hash_windows(tokens.hashes, tokens.bounds, self.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "wording": to_binary_column(_fingerprint_words(tokens)),
                    "shingles": np.diff(offsets),
                    "signature": to_binary_column(
                        compute_signatures(shingles, offsets)
                    ),
                }
            )

    def prune(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each bucket member's partner blocks after pruning. Input must be sorted by `tile` and `side`."""
        for batch in rebatch_by_key(batches, "tile"):
            signatures, (blocks, block_codes) = _decode_signatures(
                batch["signature"]
            ), factorize(batch["block"].to_numpy())
            partner_chunks = []
            for pairs in _iter_candidate_pairs(
                batch["tile"].to_numpy(), batch["side"].to_numpy()
            ):
                left, right = self.pruner.survivors(signatures, *pairs)
                partner_chunks.append(
                    np.union1d(
                        left << 32 | block_codes[right], right << 32 | block_codes[left]
                    )
                )
            partners = np.unique(np.concatenate(partner_chunks))
            offsets = run_offsets(partners >> 32)
            partner_blocks = pa.ListArray.from_arrays(
                offsets.astype(np.int32), blocks[partners & 0xFFFFFFFF]
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(partners[offsets[:-1]] >> 32),
                    "partner_blocks": partner_blocks,
                }
            )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return each linked node's count of similar documents (`linked`) and component `root` within this tile."""
        left, right, _ = self._verified(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        links = pa.table(
            {
                "node": nodes,
                "root": _min_component_labels(nodes, left, right),
                "linked": degrees.astype(int),
            }
        )
        return links.filter(degrees > 0)

    def pairs(self, tile: pa.Table) -> pa.Table:
        left, right, jaccard = self._verified(tile)
        ids = tile["doc_id"]
        return pa.table(
            {"left_id": ids.take(left), "right_id": ids.take(right), "jaccard": jaccard}
        )

    def _verified(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index pairs that pass pruning and meet the threshold, with their exact Jaccard similarity."""
        blocks = tile["block"].to_numpy()
        is_cross_block = blocks[:, None] != blocks
        pairs = np.nonzero(
            np.triu(is_cross_block if is_cross_block.any() else ~is_cross_block, 1)
        )
        left, right = self.pruner.survivors(
            _decode_signatures(tile["signature"].combine_chunks()), *pairs
        )

        tokens = self.tokenizer.split(tile["text"].combine_chunks())
        set_sizes, overlaps = _count_shingle_overlaps(
            *hash_windows(tokens.hashes, tokens.bounds, self.width)
        )
        jaccard = overlaps[left, right] / (
            set_sizes[left] + set_sizes[right] - overlaps[left, right]
        )
        is_similar = jaccard >= self.threshold
        return left[is_similar], right[is_similar], jaccard[is_similar]


def _fingerprint_words(tokens: TokenizedTexts) -> np.ndarray:
    positional_hashes = mix(
        tokens.hashes
        + expand_row_indices(tokens.counts)[1].astype(np.uint64) * GOLDEN_RATIO
    )
    prefix_sums = np.zeros((2, len(positional_hashes) + 1), np.uint64)
    np.cumsum(
        [positional_hashes, mix(positional_hashes + tokens.hashes)],
        axis=1,
        out=prefix_sums[:, 1:],
    )
    return np.diff(prefix_sums[:, tokens.bounds]).T


def _decode_signatures(column: pa.Array) -> np.ndarray:
    return raw_bytes(column)[0].view(np.uint16).reshape(-1, SIGNATURE_LENGTH)


def _iter_candidate_pairs(
    tile_keys: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs for all tiles. A row's partners are always the last rows of its tile."""
    offsets = run_offsets(tile_keys)
    tile_idx = expand_row_indices(np.diff(offsets))[0]
    last_idx = offsets[1:][tile_idx] - 1
    right_counts = np.add.reduceat(sides == RIGHT, offsets[:-1], dtype=np.int64)[
        tile_idx
    ]
    partner_counts = np.select(
        [sides == ALONE, sides == LEFT],
        [last_idx - np.arange(len(tile_keys)), right_counts],
    )
    for row_slice in slice_by_size(partner_counts, PAIRS_PER_BATCH):
        row_idx, partner_idx = expand_row_indices(partner_counts[row_slice])
        yield row_slice.start + row_idx, last_idx[row_slice][row_idx] - partner_idx


def _count_shingle_overlaps(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count of each text and the intersection size for each pair of different texts."""
    num_texts = len(offsets) - 1
    cells = np.sort(
        factorize(shingles)[1].astype(np.int64) * num_texts
        + expand_row_indices(np.diff(offsets))[0]
    )
    shingle_idx, text_idx = np.divmod(cells[run_starts(cells)], num_texts)
    set_sizes = np.bincount(text_idx, minlength=num_texts)
    is_shared = np.bincount(shingle_idx)[shingle_idx] > 1

    column_idx = np.cumsum(run_starts(shingle_idx[is_shared])) - 1
    text_idx = text_idx[is_shared]
    overlaps = np.zeros((num_texts, num_texts))
    chunk_width = max(1, MAX_MATRIX_CELLS // num_texts)
    chunk_offsets = run_offsets(column_idx // chunk_width)
    for start, stop in zip(chunk_offsets[:-1], chunk_offsets[1:], strict=True):
        incidence = np.zeros(
            (num_texts, column_idx[stop - 1] % chunk_width + 1), np.float32
        )
        incidence[text_idx[start:stop], column_idx[start:stop] % chunk_width] = 1
        overlaps += incidence @ incidence.T
    return set_sizes, overlaps


def _min_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each row's connected component."""
    min_labels = labels.copy()
    while (min_labels[left] != min_labels[right]).any():
        np.minimum.at(min_labels, left, min_labels[right])
        np.minimum.at(min_labels, right, min_labels[left])
    return min_labels
