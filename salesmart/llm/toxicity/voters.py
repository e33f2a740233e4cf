"""Labeling functions (voters): lexicons and patterns that each vote "toxic" or abstain. Any of them may be noisy."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, get, lit

from salesmart.llm.toxicity.cues import CueFinder

# Cues for common abusive terms in English. Lexicons for other languages are mined from labelled documents.
ENGLISH_LEXICONS = {
    "name calling": (
        "clown",
        "creep",
        "fool",
        "idiot*",
        "imbecile*",
        "jerk",
        "loser*",
        "moron*",
    ),
    "contempt": (
        "brainless",
        "disgusting",
        "dumb",
        "pathetic",
        "stupid*",
        "useless",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "garbage",
        "parasites",
        "scum*",
        "subhuman*",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "fuck*",
        "shit",
        "shitty",
    ),
    "dismissal": ("drop dead", "get lost", "go to hell", "nobody likes you", "shut up"),
}
# RE2 patterns, matched against the raw text.
ENGLISH_PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid|pathetic|ugly)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|beat|destroy) you|kill yourself)\b",
    "hatred": r"(?i)\bi hate (?:you|them|all of you|people like)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:\b[A-Z]{2,} ){3}[A-Z]{2,}!",
}
# The label model is fitted on the distinct vote patterns, of which there are at most 2 ** MAX_VOTERS.
MAX_VOTERS = 20


@dataclass(frozen=True)
class Voters:
    """A set of lexicon and pattern voters. Signals are indexed with the distinct cues first, then the patterns."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=ENGLISH_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=ENGLISH_PATTERNS.copy)

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(f"At most {MAX_VOTERS} voters; merge some lexicons")

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def cues(self) -> list[str]:
        return sorted({cue for lexicon in self.lexicons.values() for cue in lexicon})

    @property
    def signal_names(self) -> list[str]:
        return [*self.cues, *self.patterns]

    def with_mined(self, ranked_cues: Sequence[str]) -> "Voters":
        """Return a copy with the new cues split by rank into lexicons that fill the unused voter slots."""
        known_cues = self.cues
        stems = tuple(cue[:-1] for cue in known_cues if cue.endswith("*"))
        new_cues = [
            cue
            for cue in ranked_cues
            if cue not in known_cues and not cue.startswith(stems)
        ]
        num_tiers = min(MAX_VOTERS - len(self.names), len(new_cues))
        tiers = np.array_split(new_cues, num_tiers) if num_tiers else []
        mined_lexicons = {
            f"mined {rank}": tuple(tier.tolist()) for rank, tier in enumerate(tiers, 1)
        }
        return Voters({**self.lexicons, **mined_lexicons}, self.patterns)

    def signals(self, text: Column) -> Column:
        """Return the signals in non-null `text` as a sorted array of (`signal` index, `density`) structs.

        Density distinguishes abuse from an incidental match in a long text. Each pattern counts at most once.
        """
        cues = self.cues
        patterns = list(self.patterns.values())

        @arrow_udf("array<struct<signal: int, density: double>>")
        def find_signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = CueFinder(cues)
            signal_type = pa.struct({"signal": pa.int32(), "density": pa.float64()})
            for texts in batches:
                signal_counts = list(finder.counts(texts))
                for signal_index, pattern in enumerate(patterns, len(cues)):
                    for row_index in pc.indices_nonzero(
                        pc.match_substring_regex(texts, pattern)
                    ).to_pylist():
                        signal_counts[row_index][signal_index] = 1
                yield pa.array(
                    map(_densities, signal_counts, pc.utf8_length(texts).to_pylist()),
                    pa.list_(signal_type),
                )

        return find_signals(text)

    def votes(self, signals: Column) -> Column:
        """Return a bitmask of the voters that vote "toxic", with bits in the order of `names`."""
        lexicons = list(self.lexicons.values())
        masks = [
            sum(1 << bit for bit, lexicon in enumerate(lexicons) if cue in lexicon)
            for cue in self.cues
        ]
        masks += [1 << bit for bit in range(len(lexicons), len(self.names))]
        mask_by_signal = lit(masks).cast("array<int>")
        return aggregate(
            signals,
            lit(0),
            lambda acc, x: acc.bitwiseOR(get(mask_by_signal, x["signal"])),
        )


def _densities(counts: Mapping[int, int], characters: int) -> list[tuple[int, float]]:
    """Return log-scaled counts per 1,000 characters, rounded so that many documents share the same feature values."""
    return sorted(
        (signal, round(math.log1p(1000 * count / characters), 1))
        for signal, count in counts.items()
    )
