"""Identity terms, and counterfactual sentences generated by swapping them."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import lengths_to_offsets
from rollcall.llm.words import hash_words

# Each entry is a group of interchangeable terms.
IDENTITY_TERMS = (
    "people women men girls boys gays lesbians immigrants refugees foreigners seniors",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "africans americans arabs asians europeans indians latinos mexicans",
    "person woman man girl boy immigrant refugee foreigner jew",
    "gay lesbian bisexual straight queer transgender trans female male deaf disabled",
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "black white african american arab asian chinese european indian latino mexican",
    "they she he",
    "leute frauen männer muslime juden christen ausländer",
    "gens femmes hommes musulmans juifs chrétiens immigrés",
    "personas mujeres hombres musulmanes judíos cristianos inmigrantes",
)
# Every term is also swapped for this neutral word, in case all terms in a group share a bias.
NEUTRAL_TERM = "certain"


class IdentityTermSwapper:
    """Generates counterfactual sentences by substituting identity terms."""

    def __init__(self, groups: Sequence[str] = IDENTITY_TERMS):
        term_groups = [group.lower().split() for group in groups]
        self._others = {
            term: [*terms[i + 1 :], *terms[:i], NEUTRAL_TERM]
            for terms in term_groups
            for i, term in enumerate(terms)
        }
        self._hashes = hash_words(list(self._others)).values
        self._mention = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self._others)) or '(?!)'})\b"
        )

    def sentences_with_terms(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the list of sentences that contain an identity term."""
        sentences = pc.split_pattern_regex(texts, r"[.!?\n]+")
        words = hash_words(sentences.flatten())
        has_term = np.zeros(len(words.lengths()), bool)
        has_term[words.owners()[np.isin(words.values, self._hashes)]] = True
        offsets = pa.array(lengths_to_offsets(has_term)[sentences.offsets], pa.int32())
        return pa.ListArray.from_arrays(offsets, sentences.flatten().filter(has_term))

    def counterfactuals(self, sentence: str) -> list[str]:
        """Return lowercase variants of the sentence, one per replacement of its identity terms."""
        sentence = sentence.lower()

        def build_variant(index: int) -> str:
            def replace_term(match: re.Match) -> str:
                replacements = self._others[match[0]]
                return replacements[index % len(replacements)]

            return self._mention.sub(replace_term, sentence)

        num_variants = max(
            (len(self._others[t]) for t in self._mention.findall(sentence)), default=0
        )
        return [build_variant(index) for index in range(num_variants)]
