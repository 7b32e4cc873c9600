"""Toxicity scores from a weighted grammar of clauses.

Small finite-state transducers read a clause word by word: one follows negation, one
reported speech, one the person addressed, and one emits a match at an insult or threat.
Their composition labels each match with the states of the others, so "you idiot", "not an
idiot" and "he said idiot" count as different patterns.  The insults and the weight of
each pattern are learned from labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLAUSE, WORD = re.compile(r"[.!?;:\n]+"), re.compile(r"[^\W\d_]+")
# Words that open a threat, address somebody, negate, or report speech.
CLASSES = {
    "threat": "kill hurt destroy crush punish töten tuer frapper matar golpear".split(),
    "target": "you your yourself u du dich dir ihr tu toi vous te ti tú usted".split(),
    "negation": "not no never without nicht kein keine nie pas jamais ne nunca ni".split(),
    "report": "said says called wrote quoted sagte nannte dit disait écrit dijo llamó".split(),
}
INSULTS = "idiot moron stupid scum worthless loser".split()  # known before any label is seen
PATTERNS = [*product(("insult", "threat"), ("plain", "negated"), ("direct", "reported"), ("open", "addressed"))]


def _step(machine: str, state: int, kind: str) -> int:
    """Transitions: negation lasts three words, report and address to the clause's end."""
    if machine == "negation":
        return 3 if kind == "negation" else max(0, state - 1)
    return 1 if kind == machine else state


MACHINES = ("negation", "report", "target")
KINDS = (*CLASSES, "insult", "other")
#: The composed transducer: states and a word's class to new states and the pattern emitted.
ARCS = {}
for states in product(range(4), range(2), range(2)):
    for kind in KINDS:
        after = tuple(_step(m, s, kind) for m, s in zip(MACHINES, states, strict=True))
        match = (kind, "negated" if states[0] else "plain", "reported" if states[1] else "direct", "addressed" if states[2] else "open")
        ARCS[states, kind] = (after, PATTERNS.index(match) if match in PATTERNS else None)


@dataclass
class ToxicGrammar:
    stems: list[str]
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.kinds = {word: kind for kind, words in CLASSES.items() for word in words}
        self.is_insult = re.compile("|".join(map(re.escape, self.stems)) or "(?!)").match

    def patterns(self, text: str) -> np.ndarray:
        """How often each pattern matches in the clauses of a text in lower case."""
        counts = np.zeros(len(PATTERNS))
        for clause in CLAUSE.split(text):
            state = (0, 0, 0)
            for word in WORD.findall(clause):
                kind = self.kinds.get(word) or ("insult" if self.is_insult(word) else "other")
                state, match = ARCS[state, kind]
                if match is not None:
                    counts[match] += 1
        return counts


def _finder(grammar: ToxicGrammar) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for stem in {*grammar.stems, *CLASSES["threat"]}:
        machine.add_word(stem, stem)
    machine.make_automaton()
    return machine


def _rows(texts: pa.Array, grammar: ToxicGrammar):
    """Pattern counts of each text; most texts hold no stem at all and are done at once."""
    finder, none = _finder(grammar), np.zeros(len(PATTERNS))
    for text in texts:
        folded = (text.as_py() or "").lower()
        yield grammar.patterns(folded) if next(finder.iter(folded), None) else none


def _contexts(batches):
    """(stem, neighbours, label) of every word, once for each text."""
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            words = ["", *WORD.findall((text.as_py() or "").lower()), ""]
            seen = {(word[:n], f"{before} {after}") for before, word, after in zip(words, words[1:], words[2:], strict=False)
                    for n in {4, 5, 6, len(word)} if 4 <= n <= len(word)}
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in seen], pa.string()), pa.array([c for _, c in seen], pa.string()),
                                              pa.array([toxic.as_py()] * len(seen), pa.int32())], names=["stem", "context", "toxic"])


def learn_insults(sample: DataFrame, *, min_contexts: int = 6, share: float = 0.005, purity: float = 0.98) -> list[str]:
    """Word beginnings that stand in toxic texts only, between many different neighbours."""
    seen = sample.mapInArrow(_contexts, "stem string, context string, toxic int").distinct()
    stems = (seen.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= min_contexts) & (F.col("toxic") >= purity * F.col("n"))))
    toxic = {r["stem"]: r["toxic"] for r in stems.collect()}
    least = max(min_contexts, share * max(toxic.values(), default=0) * 10)
    chosen: dict[str, int] = {}
    for stem in sorted(toxic, key=lambda s: (len(s), s)):
        shorter = next((s for s in chosen if stem.startswith(s)), None)
        if toxic[stem] < least or (shorter and toxic[stem] < toxic[shorter]):
            continue
        chosen.pop(shorter, None)  # as frequent as its beginning, so more exact
        chosen[stem] = toxic[stem]
    return sorted(chosen)


def learn_grammar(labelled: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", per_class: int = 3000) -> ToxicGrammar:
    """Insult stems and pattern weights from at most ``per_class`` texts of each label.

    The sample is fixed by a hash of the ids.  Null labels and texts are left out; with one
    class only, the built-in insults and plain weights are used.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropDuplicates(["id"])
    picked = None
    for label in (0, 1):
        some = marked.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(picked), "id").select("text", "toxic").checkpoint()  # 2 x per_class rows at most
    grammar = ToxicGrammar(sorted({*INSULTS, *learn_insults(sample)}), np.ones(len(PATTERNS)), -1.0)

    def count(batches):
        for batch in batches:
            rows = [r.tolist() for r in _rows(batch.column("text"), grammar)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], names=["counts", "toxic"])

    rows = sample.mapInArrow(count, "counts array<double>, toxic int").collect()
    y = np.array([r["toxic"] for r in rows], float)
    if 0 < y.sum() < len(y):
        x = np.column_stack([np.log1p([r["counts"] for r in rows]), np.ones(len(y))])
        start = np.append(np.ones(len(PATTERNS)), -1.0)
        beta = start.copy()
        for _ in range(50):  # Newton steps towards weights that stay near one without evidence
            p = 1 / (1 + np.exp(-x @ beta))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(x.shape[1]), x.T @ (y - p) - 0.1 * (beta - start))
            beta += step * min(1.0, 2 / np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
        grammar.weights, grammar.bias = beta[:-1], float(beta[-1])
    return grammar


def toxicity(text: Column | str, grammar: ToxicGrammar) -> Column:
    """Score from 0 to 1 of a whole text; a null or empty text has the score of no match."""
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([*_rows(texts, grammar)]).reshape(-1, len(PATTERNS))
        return pa.array(1 / (1 + np.exp(-(np.log1p(x) @ grammar.weights + grammar.bias))))

    return F.arrow_udf(score, "double")(text)
