"""Word probabilities under a unigram subword model, marginalised over all segmentations (Kudo 2018)."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import sentencepiece

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# The backward pass collects a word's piece matches in chunks of this many bytes.
_STRETCH_BYTES = 4096


@dataclass(frozen=True)
class UnigramVocabulary:
    """Natural log probabilities of subword pieces and of end-of-text. A space in a piece marks the start of a word."""

    pieces: Mapping[bytes, float]
    end: float

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> "UnigramVocabulary":
        """Normalise weights to probabilities, after adding the minimum weight to end-of-text and every single byte."""
        min_weight, weights = min(weights.values()), dict(weights)
        for byte in range(256):
            weights[bytes([byte])] = weights.get(bytes([byte]), 0.0) + min_weight
        total = sum(weights.values()) + min_weight
        return cls(
            {piece: math.log(weight / total) for piece, weight in weights.items()},
            math.log(min_weight / total),
        )

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces and scores of a SentencePiece model without any training.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces by
        frequency, so they are converted to weights using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {
            model.id_to_piece(piece_id)
            .replace(_WORD_START, " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        if all(score.is_integer() for score in scores.values()):
            by_frequency = sorted(scores, key=scores.get, reverse=True)
            return cls.from_weights(
                {piece: 1 / rank for rank, piece in enumerate(by_frequency, start=1)}
            )
        return cls.from_weights(
            {piece: math.exp(score) for piece, score in scores.items()}
        )

    def with_counts(
        self, counts: Mapping[bytes, float], prior: float
    ) -> "UnigramVocabulary":
        """Re-estimate probabilities from piece counts plus ``prior`` pseudo-counts distributed as in this vocabulary."""
        total = math.fsum(counts.values()) + prior
        weights = {
            piece: counts.get(piece, 0.0) + prior * math.exp(score)
            for piece, score in self.pieces.items()
        }
        pieces = {piece: math.log(weight / total) for piece, weight in weights.items()}
        return UnigramVocabulary(pieces, self.end + math.log(prior / total))

    def word_scorer(self) -> Callable[[bytes], float]:
        """Return a function that computes a word's log10 probability with the forward algorithm over its lattice."""
        matcher = self._matcher()
        return lambda word: _forward_log_probs(matcher, " " + word.decode("latin-1"))[
            -1
        ] / math.log(10)

    def expected_counts(self, words: Iterable[bytes]) -> dict[bytes, float]:
        """Return each piece's expected count in ``words``, weighting every segmentation by its posterior probability."""
        matcher = self._matcher()
        max_piece_length = max(map(len, self.pieces))
        counts = defaultdict(float)
        for word in words:
            text = " " + word.decode("latin-1")
            forward = _forward_log_probs(matcher, text)
            # Posterior probability of a piece boundary at each position.
            boundary_probs = [0.0] * len(text) + [1.0]
            for chunk_start in reversed(range(0, len(text), _STRETCH_BYTES)):
                scan_start = max(0, chunk_start - max_piece_length)
                for last_index, (length, score, piece) in reversed(
                    list(matcher.iter(text[scan_start : chunk_start + _STRETCH_BYTES]))
                ):
                    if (end := scan_start + last_index + 1) > chunk_start:
                        posterior = boundary_probs[end] * math.exp(
                            forward[end - length] + score - forward[end]
                        )
                        boundary_probs[end - length] += posterior
                        counts[piece] += posterior
        return counts

    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            matcher.add_word(piece.decode("latin-1"), (len(piece), score, piece))
        matcher.make_automaton()
        return matcher


def _forward_log_probs(matcher: ahocorasick.Automaton, text: str) -> list[float]:
    """Return the natural log probability of every prefix of ``text``."""
    forward = [0.0] + [-math.inf] * len(text)
    for last_index, (length, score, _) in matcher.iter(text):
        high = forward[last_index + 1 - length] + score
        low = forward[last_index + 1]
        if low > high:
            high, low = low, high
        forward[last_index + 1] = high + math.log1p(math.exp(low - high))
    return forward
