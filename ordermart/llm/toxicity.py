"""Toxicity scores from boosted trees over dense features of a text.

A lexicon of words and word beginnings that are typical of toxic texts is
learnt from labelled rows.  Every text is then described by a few numbers: how
densely lexicon words stand in it, how near to words that address the reader,
and how much of it is capitals, punctuation and disguised words.  Boosted
trees turn these into a margin and isotonic regression turns the margin into a
probability.  In training, each fold of the labelled rows is described with a
lexicon learnt from the others and calibrated with trees grown on the others,
so no step trusts what another has learnt by heart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import row_blocks, text_bytes
from ordermart.llm.boosting import BoostedTrees, fit_isotonic, fit_trees
from ordermart.llm.sampling import sample_per_label
from ordermart.llm.store import stored

#: Letters of the word beginnings that the lexicon may hold beside whole words.
BEGINNINGS = (4, 6)
#: Entries of the lexicon at most, toxic texts that must have one, and the
#: least log odds of being toxic that it must stand for.
ENTRIES, SUPPORT, LEAST_WEIGHT = 5000, 3, 2.0
FOLDS = 5
#: Tokens within which an address counts as near, tokens a worker remembers
#: and bytes of text described at once.
NEAR, REMEMBERED, BLOCK = 6, 300_000, 4 << 20
#: Words that address the reader in the languages the texts are mostly in.
ADDRESS = frozenset("""
    you your yours yourself u ur du dich dir dein deine deiner ihr euch euer sie ihnen
    tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros vuestro su sus""".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasii")
WORD = re.compile(r"[^\W\d_]+")
#: Letters with signs or digits between them, apostrophes and hyphens aside.
HIDDEN = re.compile(r"[^\W\d_](?:[^\w'’\-]|[\d_])+[^\W\d_]")
#: What is known of a token: its words, greatest lexicon weight, whether it is
#: toxic, toxic in disguise, an address, all capitals or disguised, and how
#: many capitals, exclamation marks, signs and characters it has.
WORDS, WEIGHT, TOXIC, VEILED, ADDRESSES, SHOUTED, DISGUISED, CAPITALS, CALLS, SIGNS, CHARACTERS = range(11)
FEATURES = 15


class TokenTable(dict):
    """Numbers of tokens, and a row of facts for each, found when a token is
    first met."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon, self.facts = lexicon, []

    def weight(self, word: str) -> float:
        """The greatest weight that a lower-case word has, 0 if none."""
        get = self.lexicon.get
        return max(get(word + " ", 0.0), *(get(word[:k], 0.0) for k in BEGINNINGS))

    def __missing__(self, token: str) -> int:
        low = token.lower()
        words = WORD.findall(low)
        plain = max(map(self.weight, words), default=0.0)
        hidden = HIDDEN.search(low) is not None
        veiled = self.weight("".join(WORD.findall(low.translate(DISGUISE)))) if hidden else 0.0
        capitals = sum(map(str.isupper, token)) if low != token else 0
        signs = 0 if token.isalnum() else sum(not c.isalnum() for c in token)
        self.facts.append((len(words), max(plain, veiled), plain > 0, veiled > plain,
                           not ADDRESS.isdisjoint(words), capitals > 2 and token.isupper(), hidden,
                           capitals, token.count("!"), signs, len(token)))
        self[token] = number = len(self)
        return number


def describe(texts: list[str], table: TokenTable) -> np.ndarray:
    """The features of some texts, one row each."""
    if len(table) > REMEMBERED:
        table.clear()
        table.facts.clear()
    tokens = [text.split() for text in texts]
    count = np.array([len(t) for t in tokens])
    ids = np.fromiter((table[t] for own in tokens for t in own), np.int64, int(count.sum()))
    facts = np.array(table.facts, np.float32).reshape(-1, WEIGHT + 10)
    row = np.repeat(np.arange(len(texts)), count)
    sums = np.stack([np.bincount(row, facts[ids, k], len(texts)) for k in range(facts.shape[1])], 1)
    # Lexicon words are few, so what follows is short.
    toxic = np.flatnonzero(facts[ids, WEIGHT] > 0)
    address = np.flatnonzero(facts[ids, ADDRESSES] > 0)
    near = np.zeros(len(toxic), bool)
    if len(address):
        k = np.searchsorted(address, toxic)
        for other in (address[np.minimum(k, len(address) - 1)], address[np.maximum(k - 1, 0)]):
            near |= (np.abs(other - toxic) <= NEAR) & (row[other] == row[toxic])
    near = np.bincount(row[toxic], near, len(texts))
    kinds = np.unique(np.stack([row[toxic], ids[toxic]], 1), axis=0)
    top = np.zeros(len(texts))
    np.maximum.at(top, row[toxic], facts[ids[toxic], WEIGHT])
    hits = np.bincount(row[toxic], minlength=len(texts))
    words, size = np.maximum(sums[:, WORDS], 1), np.maximum(sums[:, CHARACTERS], 1)
    return np.stack([hits / words, np.log1p(hits), np.bincount(kinds[:, 0], minlength=len(texts)), top,
                     sums[:, WEIGHT] / words, sums[:, VEILED], near / words, near / np.maximum(hits, 1),
                     sums[:, ADDRESSES] / words, sums[:, CAPITALS] / size, sums[:, SHOUTED] / words,
                     sums[:, CALLS] / size, sums[:, SIGNS] / size, sums[:, DISGUISED] / words,
                     np.log1p(sums[:, WORDS])], 1)


def describe_all(texts: pa.Array, table: TokenTable) -> np.ndarray:
    found = [np.zeros((0, FEATURES))]
    for a, b in row_blocks(text_bytes(texts)[1], BLOCK):
        found.append(describe([t or "" for t in texts.slice(a, b - a).to_pylist()], table))
    return np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """Without trees, every score is ``base``."""

    base: float
    lexicon: dict[str, float] | None = None
    trees: BoostedTrees | None = None
    margins: np.ndarray | None = None
    chances: np.ndarray | None = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.trees.margins(x), self.margins, self.chances), 0, 1)


def learn_lexicons(rows: DataFrame) -> list[dict[str, float]]:
    """Words and beginnings that far more toxic than other texts have, learnt
    from all ``rows`` (text, label, fold) but those of each fold, and from all.
    Spark counts the texts; only the entries that may be kept reach the
    driver."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    forms = [F.transform(words, lambda w: F.concat(w, F.lit(" ")))]
    forms += [F.transform(F.filter(words, lambda w, k=k: F.length(w) >= k), lambda w, k=k: F.substring(w, 1, k))
              for k in BEGINNINGS]
    cells = [(F.col("label") == label) & (F.col("fold") == fold) for label in (1, 0) for fold in range(FOLDS)]
    totals = np.array(rows.agg(*map(F.count_if, cells)).head(), float)
    held = (rows.select("label", "fold", F.explode(F.array_distinct(F.concat(*forms))).alias("form"))
            .groupBy("form").agg(*[F.count_if(c).alias(f"n{i}") for i, c in enumerate(cells)]))
    bad, good = (sum((F.col(f"n{i}") for i in part), F.lit(0)) for part in (range(FOLDS), range(FOLDS, 2 * FOLDS)))
    odds = F.log((bad + 0.5) / (good + 0.5) * float((totals[FOLDS:].sum() + 1) / (totals[:FOLDS].sum() + 1)))
    kept = (held.where(bad >= SUPPORT).withColumn("odds", odds).where(F.col("odds") >= LEAST_WEIGHT)
            .orderBy(F.desc(F.col("odds") * F.sqrt(bad)), "form").limit(ENTRIES).drop("odds").collect())
    counts = np.array([r[1:] for r in kept], float).reshape(-1, 2, FOLDS)
    totals, out = totals.reshape(2, FOLDS), []
    for left_out in [*range(FOLDS), None]:
        use = np.arange(FOLDS) != left_out if left_out is not None else np.ones(FOLDS, bool)
        n, all_ = counts[:, :, use].sum(2), totals[:, use].sum(1)
        weight = np.log((n[:, 0] + 0.5) / (n[:, 1] + 0.5) * (all_[1] + 1) / (all_[0] + 1))
        out.append({r["form"]: float(w) for r, w, b in zip(kept, weight, n[:, 0])
                    if b >= SUPPORT and w >= LEAST_WEIGHT})
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, name: str, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", per_label: int = 3000) -> ToxicityModel:
    """Learn from about ``per_label`` labelled documents of each label, stored
    under ``name`` meanwhile.

    They are weighted so that the labels are as frequent as in the whole
    table.  With rows of one label only, every score is that label; without
    any, 0.  Of a key with several labels the greatest counts.
    """
    known = labels.where(F.col(label).isin(0, 1))
    chosen = (sample_per_label(known, label, key, per_label).groupBy(F.col(key).alias("key"))
              .agg(F.max(label).alias("label")))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "text"), F.lit(FOLDS)).cast("int")
    rows = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
                  .join(F.broadcast(chosen), "key").select("text", "label", fold.alias("fold")), name)
    counts = {r[0]: r["count"] for r in known.groupBy(label).count().collect()}
    if len(counts) < 2 or rows.select("label").distinct().count() < 2:
        return ToxicityModel(counts.get(1, 0) / max(sum(counts.values()), 1))
    lexicons = learn_lexicons(rows)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        x, folds = np.zeros((len(texts), FEATURES)), folds.to_numpy()
        for fold in np.unique(folds):
            own = np.flatnonzero(folds == fold)
            x[own] = describe_all(texts.take(pa.array(own)), TokenTable(lexicons[fold]))
        return pa.array(list(x), pa.list_(pa.float64()))

    seen = rows.select("fold", "label", features("text", "fold").alias("x")).toPandas()
    x = np.stack(seen["x"].to_list())
    order = np.lexsort([*x.T, seen["label"], seen["fold"]])
    x, y, folds = x[order], seen["label"].to_numpy(float)[order], seen["fold"].to_numpy()[order]
    weight = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    weight *= len(y) / weight.sum()
    margins = np.zeros(len(y))
    for fold in np.unique(folds):
        own = folds == fold
        others = ~own if not own.all() else own
        margins[own] = fit_trees(x[others], y[others], weight[others]).margins(x[own])
    return ToxicityModel(0.0, lexicons[-1], fit_trees(x, y, weight), *fit_isotonic(margins, y, weight))


def toxicity_column(text: str | Column, model: ToxicityModel) -> Column:
    """Probability (double, 0 to 1) that a text is toxic, from the whole text.
    NULL and empty texts get what the trees give for a text without words."""
    if model.trees is None:
        return F.lit(float(model.base))
    table = TokenTable(model.lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(describe_all(texts, table)), pa.float64())

    return score(text)
