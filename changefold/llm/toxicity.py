"""Toxicity scores from a weighted grammar of clauses.

A lexicon turns words into symbols: insult, threat, target, negation, report. Transducers then read a
clause's symbols one after another and change their weights: a target makes an insult or a threat
count for more, a threat needs a target, negated and reported words count for less. The weights of a
text's matched clauses add up to its evidence, from which the score follows.

The weights of insults come from labelled texts: words and word beginnings are chosen so that every
toxic text is covered several times, each by those that mark toxic texts best. The same texts tell how
much evidence makes a text toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.tables import columns_of
from changefold.llm.text import slices

#: Labelled texts that the lexicon is learned from, at most.
TRAINING_TEXTS = 12_000
#: Letters of the word beginnings that are tried besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Candidates for the lexicon, and entries chosen, at most.
CANDIDATES, ENTRIES = 5000, 400
#: A clause reaches no further than so many characters from its insult or threat.
REACH = 200

INSULTS = "idiot idiots moron morons stupid loser losers trash scum worthless pathetic disgusting dumb imbecile idiota imbécil estúpido idiotin dummkopf abschaum connard crétin".split()
THREATS = "kill hurt destroy beat shoot stab burn töten umbringen schlagen tuer frapper matar golpear".split()
TARGETS = "you your yourself u ya du dich dir euch ihr sie tu te toi vous ton tú ti usted ustedes".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais nunca tampoco".split()
REPORTS = "said says wrote quoted called reported sagte schrieb dit écrit dijo escribió".split()
#: Weight of an insult that the labels say too little about, and of a threat; evidence that makes a text
#: toxic where labels don't tell.
UNSEEN, THREAT, CUT = 3.0, 4.0, 2.0

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_STOPS = ".!?;\n"


class Transducer(NamedTuple):
    """arcs: from (state, symbol) to (state, factor on the symbol's weight). Other symbols pass; the
    machine is back in state 0 after ``span`` words without an arc."""

    arcs: dict[tuple[int, str], tuple[int, float]]
    span: int

    def apply(self, clause: list[tuple[int, str, float]]) -> list[tuple[int, str, float]]:
        state, last, out = 0, 0, []
        for at, symbol, weight in clause:
            if at - last > self.span:
                state = 0
            if arc := self.arcs.get((state, symbol)):
                state, last = arc[0], at
                weight *= arc[1]
            out.append((at, symbol, weight))
        return out


#: In this order: targets before and after, then negation and reported speech.
GRAMMAR = (
    Transducer({(0, "target"): (1, 1.0), (1, "target"): (1, 1.0), (1, "insult"): (1, 1.25)}, 6),
    Transducer({(0, "threat"): (1, 0.0), (1, "target"): (0, 1.0), (1, "threat"): (1, 0.0)}, 3),
    Transducer({(0, "negation"): (1, 1.0), (1, "negation"): (1, 1.0), (1, "insult"): (0, 0.6), (1, "aimed"): (0, 0.3)}, 3),
    Transducer({(0, "report"): (1, 1.0), (1, "insult"): (1, 0.7), (1, "aimed"): (1, 0.5)}, 12),
)


def _aimed(clause: list[tuple[int, str, float]]) -> list[tuple[int, str, float]]:
    """Threats that a target follows within three words."""
    targets = [at for at, symbol, _ in clause if symbol == "target"]
    return [(at, "aimed" if symbol == "threat" and any(0 < t - at <= 3 for t in targets) else symbol, w) for at, symbol, w in clause]


class Grammar:
    """entries: weight of each word, or of each word beginning if it ends in a hyphen. cut: the evidence
    at which a text is as likely toxic as not."""

    def __init__(self, entries: dict[str, float], cut: float) -> None:
        self.entries, self.cut = entries, cut
        self.lengths = sorted({len(x) - 1 for x in entries if x[-1] == "-"})
        self.symbols = {w: s for s, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws}
        self.search = ahocorasick.Automaton()
        for x in [*entries, *THREATS]:
            self.search.add_word(x.rstrip("-"), len(x.rstrip("-")))
        self.search.make_automaton()

    def insult(self, word: str) -> float:
        return max([self.entries.get(word, 0.0), *(self.entries.get(word[:n] + "-", 0.0) for n in self.lengths if len(word) >= n)])

    def clause(self, words: list[str]) -> float:
        """The weight of a clause."""
        read = []
        for at, word in enumerate(words):
            if weight := self.insult(word):
                read.append((at, "insult", weight))
            elif symbol := self.symbols.get(word):
                read.append((at, symbol, THREAT if symbol == "threat" else 0.0))
        read = _aimed(read)
        for transducer in GRAMMAR:
            read = transducer.apply(read)
        return sum(weight for _, _, weight in read)

    def evidence(self, text: str) -> float:
        """The weights of all clauses with an insult or a threat."""
        text, total, done = text.lower(), 0.0, -1
        for end, length in self.search.iter(text):
            start = end - length + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            low = max(done, max(text.rfind(x, max(0, start - REACH), start) for x in _STOPS) + 1, start - REACH, 0)
            ends = [at for x in _STOPS if (at := text.find(x, end + 1, end + REACH)) >= 0]
            done = min(ends, default=min(len(text), end + REACH))
            while done < len(text) and text[done].isalpha():  # don't cut a word
                done += 1
            total += self.clause(_WORD.findall(text, low, done))
        return total

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(min(30.0, self.cut - evidence)))


def _features(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            (toxic if label else clean).update(_features(text or ""))
        yield pa.RecordBatch.from_arrays([pa.array(list(toxic), pa.string()), pa.array(list(toxic.values()), pa.int64()), pa.array([0] * len(toxic), pa.int64())], ["feature", "toxic", "clean"])
        yield pa.RecordBatch.from_arrays([pa.array(list(clean), pa.string()), pa.array([0] * len(clean), pa.int64()), pa.array(list(clean.values()), pa.int64())], ["feature", "toxic", "clean"])


def _present(features: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {x: k for k, x in enumerate(features)}
        for batch in batches:
            found = [[place[x] for x in _features(text or "") if x in place] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["found"])
    return run


def learn(docs: DataFrame, labels: DataFrame, train: Column | None = None) -> Grammar:
    """Learn the lexicon from labelled texts (``labels``: doc_id, toxic) for which ``train`` holds.

    At most TRAINING_TEXTS labels count, chosen by a hash of their id. Without labels of both kinds, the
    built-in insults remain.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & (F.lit(True) if train is None else train))
    chosen = usable.select("doc_id", (F.col("toxic") == 1).alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_TEXTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sizes = {row.toxic: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    weight = lambda toxic, clean: math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
    if not n_toxic or not n_clean:
        return Grammar(dict.fromkeys(INSULTS, UNSEEN), CUT)
    counts = sample.mapInArrow(_count, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    least = max(4, n_toxic // 100)
    marking = counts.filter((F.col("toxic") >= least) & (F.col("clean") * 10 * n_toxic <= F.col("toxic") * n_clean))
    found = marking.orderBy(F.desc("toxic"), "feature").limit(CANDIDATES).collect()
    names, strength = tuple(r.feature for r in found), [weight(r.toxic, r.clean) for r in found]
    rows = sample.filter("toxic").mapInArrow(_present(names), "found array<int>").collect()
    cover = np.zeros((len(rows), len(names)), bool)
    for k, row in enumerate(rows):
        cover[k, row.found] = True
    entries, open_share = dict.fromkeys(INSULTS, UNSEEN), np.ones(len(rows))
    # Of entries that cover the same texts, the one that is purer, then longer, comes first.
    value = np.array([(r.toxic / (r.toxic + r.clean)) * (1 + len(r.feature.rstrip("-")) / 1000) for r in found])
    while len(names) and len(entries) < ENTRIES:
        gain = open_share @ cover * value
        best = int(gain.argmax())
        if gain[best] < max(1.0, n_toxic / 400):
            break
        entries[names[best]] = strength[best]
        open_share[cover[:, best]] /= 2
        cover[:, best] = False
    scored = score_toxicity(sample, Grammar(entries, CUT)).select("toxic", "toxic_evidence").collect()
    return Grammar(entries, _best_cut(np.array([r.toxic for r in scored], bool), np.array([r.toxic_evidence for r in scored], float)))


def _best_cut(toxic: np.ndarray, evidence: np.ndarray) -> float:
    """The cut with the fewest errors, a quarter of the way from the clean side to the toxic one."""
    steps = np.unique(np.append(evidence, 0.0))
    missed = np.searchsorted(np.sort(evidence[toxic]), steps, side="right")
    wrong = (~toxic).sum() - np.searchsorted(np.sort(evidence[~toxic]), steps, side="right")
    best = int((missed + wrong).argmin())
    return float(steps[best] + (steps[best + 1] - steps[best]) / 4) if best + 1 < len(steps) else CUT


@lru_cache(maxsize=1)
def _built(entries: tuple[tuple[str, float], ...], cut: float) -> Grammar:
    return Grammar(dict(entries), cut)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_evidence`` to every row; null and empty texts have no evidence."""
    entries, cut = tuple(grammar.entries.items()), grammar.cut
    docs = docs.drop("toxicity", "toxic_evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = _built(entries, cut)
        for batch in slices(batches):
            found = [built.evidence(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(built.score, found), pa.float64()), pa.array(found, pa.float64())],
                                             [*batch.schema.names, "toxicity", "toxic_evidence"])

    return docs.mapInArrow(run, f"{columns_of(docs)}, toxicity double, toxic_evidence double")
