"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are the term densities of a supplied and a learned lexicon, the proximity of those
terms to second-person pronouns, and the rates of capitals, punctuation and obfuscated spelling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import Texts, byte_lookup_table
from tallyhouse.llm.boosting import BoostedTrees, Isotonic
from tallyhouse.llm.corpus import temp_column_name
from tallyhouse.llm.lexicon import IS_LETTER, Lexicon, TermCounts, Words
from tallyhouse.llm.training import Examples
from tallyhouse.llm.workers import text_chunks, with_score

# Common English insults and profanity. Other words and languages are learned from the labels.
INSULTS = """
    asshole bastard bitch crap cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile
    jerk loser losers moron morons pathetic scum scumbag shit stupid ugly vile worthless
""".split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

_PRONOUNS = Lexicon.of(SECOND_PERSON)
_IS_PUNCTUATION = byte_lookup_table(punctuation.encode())
_PROXIMITY_WINDOW = 5
_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size does not depend on the corpus that it scores."""

    given: Lexicon
    learned: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls, examples: Examples, insults: Sequence[str] = INSULTS
    ) -> "ToxicityModel":
        """Fit the lexicon, trees and calibration. With no toxic examples, all scores are 0.

        Features use out-of-fold lexicons and calibration uses out-of-fold margins, which avoids
        overfitting through target leakage.
        """
        labels = examples.labels
        seed_lexicon = Lexicon.of(insults)
        fold_ids = np.arange(len(labels)) * _FOLDS // max(len(labels), 1)
        term_counts = TermCounts(examples, fold_ids, _FOLDS)
        blocks = [features(examples.texts[:0], seed_lexicon, seed_lexicon)]
        for held_out in range(_FOLDS):
            texts, learned_lexicon = examples.texts.filter(
                fold_ids == held_out
            ), term_counts.lexicon(held_out)
            blocks += [
                features(chunk, seed_lexicon, learned_lexicon)
                for chunk in text_chunks(texts)
            ]
        feature_matrix = np.vstack(
            [np.column_stack(list(block.values())) for block in blocks]
        )

        margins = np.empty(len(labels))
        for held_out in range(_FOLDS):
            trees = BoostedTrees.fit(
                feature_matrix[fold_ids != held_out], labels[fold_ids != held_out]
            )
            margins[fold_ids == held_out] = trees.margins(
                feature_matrix[fold_ids == held_out]
            )
        trees = BoostedTrees.fit(feature_matrix, labels)
        return cls(
            seed_lexicon, term_counts.lexicon(), trees, Isotonic.fit(margins, labels)
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must be non-null."""
        feature_matrix = np.column_stack(
            list(features(texts, self.given, self.learned).values())
        )
        has_text = np.diff(Texts.of(texts).offsets) > 0
        return has_text * self.calibration(self.trees.margins(feature_matrix))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column ranging from 0 to 1. A null or empty text scores 0."""
        return with_score(docs, self.predict)

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, with the schema unchanged."""
        score_col = temp_column_name(docs)
        return (
            with_score(docs, self.predict, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def features(
    texts: pa.Array, seed_lexicon: Lexicon, learned_lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Extract named features from non-null texts, with one value per text."""
    words, n_texts = Words.of(texts), len(texts)

    def sum_per_text(
        selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.doc[selection], weights, n_texts)

    # A stem can also match benign words, so compute features both with and without stem matches.
    word_weights = learned_lexicon.weigh(words.hashes)
    stem_weights = word_weights.copy()
    for word_idx, hashes in words.stems():
        stem_weights[word_idx] = np.maximum(
            stem_weights[word_idx], learned_lexicon.weigh(hashes)
        )
    is_seed_term = seed_lexicon.weigh(words.hashes) > 0
    is_pronoun = _PRONOUNS.weigh(words.hashes) > 0
    hits = {"given": sum_per_text(is_seed_term)}
    max_weights = {}
    # Stems go first: tied splits use the first feature, and stems generalize to unseen word forms.
    for name, term_weights in (("stem", stem_weights), ("word", word_weights)):
        hit_idx = np.flatnonzero(term_weights > 0)
        hits |= {
            f"{name}s": sum_per_text(hit_idx),
            f"{name}_evidence": sum_per_text(hit_idx, term_weights[hit_idx]),
        }
        max_weights[f"strongest_{name}"] = np.zeros(n_texts)
        np.maximum.at(
            max_weights[f"strongest_{name}"], words.doc[hit_idx], term_weights[hit_idx]
        )

    abusive_idx = np.flatnonzero(is_seed_term | (stem_weights > 0))
    proximity = _pronoun_proximity(words.doc, abusive_idx, np.flatnonzero(is_pronoun))
    totals = hits | {
        "second_person_proximity": sum_per_text(abusive_idx, proximity),
        "second_person": sum_per_text(is_pronoun),
        "disguised": sum_per_text(words.is_disguised),
        "disguised_abuse": sum_per_text(abusive_idx, words.is_disguised[abusive_idx]),
        "single_letters": sum_per_text(words.lengths == 1),
    }
    n_words = np.maximum(np.bincount(words.doc, minlength=n_texts), 1)
    densities = {f"{name}_density": value / n_words for name, value in totals.items()}
    return max_weights | hits | densities | _extract_style_features(Texts.of(texts))


def _pronoun_proximity(
    doc_idx: np.ndarray, word_idx: np.ndarray, pronoun_idx: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest pronoun in its text, or 0 if out of range."""
    positions = np.arange(len(doc_idx)) + doc_idx * _PROXIMITY_WINDOW
    pronoun_pos = np.concatenate([[-np.inf], positions[pronoun_idx], [np.inf]])
    next_idx = np.searchsorted(pronoun_pos, positions[word_idx])
    distance = np.minimum(
        pronoun_pos[next_idx] - positions[word_idx],
        positions[word_idx] - pronoun_pos[next_idx - 1],
    )
    return (distance <= _PROXIMITY_WINDOW) / np.maximum(distance, 1)


def _extract_style_features(texts: Texts) -> dict[str, np.ndarray]:
    data = texts.data
    sizes = np.maximum(np.diff(texts.offsets), 1)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = data[1:] == data[:-1]
    is_repeat[texts.offsets] = False
    masks = {
        "capital_rate": data - ord("A") < 26,
        "punctuation_rate": _IS_PUNCTUATION.take(data),
        "exclamation_rate": (data == ord("!")) | (data == ord("?")),
        "stretched_rate": is_repeat[1:] & is_repeat[:-1] & IS_LETTER.take(data),
    }
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets)) / sizes
        for name, mask in masks.items()
    }
