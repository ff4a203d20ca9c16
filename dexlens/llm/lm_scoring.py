"""Language-model scores of texts: a smoothed word count model and a causal self-attention model.

Texts are sequences of words (runs without ASCII white space, A-Z in lower case) and an end.  The
counts cover every training text.  The attention model reads the words' subword ids.  It starts from
weights fitted on a bounded sample; then every part of the corpus goes on with its own texts, each of
them from start to end, and the parts' weights are averaged.  The model's probability of a word is the mean of what
attention and counts give it, so that it knows the words of the whole corpus too.  Attention gives a
word the chance of its ids and of its ending there, so all words and the end share a probability of 1.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property
from itertools import chain, pairwise, repeat

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm.bpe import PATTERN
from dexlens.llm.lm_model import WIDTH, WINDOW, Attention, Scorer, as_rows, fresh_model, from_rows, train
from dexlens.llm.tables import stored

#: Words that one task handles at a time, and texts.
CHUNK_WORDS = 500_000
CHUNK_TEXTS = 60_000
#: Most frequent words whose counts every task holds.
FREQUENT = 100_000
#: What the first weights are fitted on: so many texts at most, and so many windows of each.
SAMPLE_TEXTS = 4_000
SAMPLE_WINDOWS = 16
#: Windows that a task holds at a time while it goes on fitting.
HELD_WINDOWS = 50_000
SMOOTHING = 0.1
#: Words hold no ASCII white space, so the split needs no look ahead, which fails on very long runs.
WORD_PATTERN = PATTERN.replace(r"\s+(?!\S)|", "")
OTHER_SPACE = re.compile(r"[^\S ]")
#: Distinct words whose subword ids a task remembers at a time, and those that it counts at a time.
REMEMBERED = 150_000
HELD_WORDS = 500_000


class WordIds(dict):
    """The subword ids of distinct words, each as it stands after a space."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, line: str) -> np.ndarray:
        # There are no special tokens, and looking for them takes a third of the time.
        return np.array(self.encoding.encode_ordinary(line), dtype=np.int32)

    def __missing__(self, word: bytes) -> np.ndarray:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.encode(" " + word.decode())
        return found

    def of_all(self, words: list[bytes]) -> np.ndarray:
        """The ids of the words one after another, encoded at once unless a word holds a white space beyond ASCII."""
        line = b" ".join(words).decode()
        if words and (line.isascii() or not OTHER_SPACE.search(line)):
            return self.encode(" " + line)
        return np.concatenate([np.empty(0, dtype=np.int32), *(self[w] for w in words)])


def opening_ids(ranks: dict[bytes, int]) -> np.ndarray:
    """By id, whether it begins a word or is the end, which comes last.  Words hold no space, so no other id has one first."""
    opens = np.zeros(max(ranks.values()) + 2, dtype=bool)
    opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
    opens[-1] = True
    return opens


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def chunks_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
    """The rows with the words of their texts, at most ``CHUNK_WORDS`` at a time or one text."""
    for batch in batches:
        start, held, words = 0, 0, []
        for i, text in enumerate(batch["text"]):
            found = words_of(text)
            if words and (held + len(found) > CHUNK_WORDS or len(words) == CHUNK_TEXTS):
                yield batch.iloc[start:i], words
                start, held, words = i, 0, []
            words.append(found)
            held += len(found)
        if words:
            yield batch.iloc[start:], words


def count_words(rows: DataFrame) -> DataFrame:
    """Of each distinct ``word``: ``count``, how often it stands in training texts, and ``seen``, in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned, others = Counter(), Counter()

        def counted() -> pd.DataFrame:
            words = [*learned, *others]
            counts = np.fromiter(chain(learned.values(), repeat(0, len(others))), dtype=np.int64, count=len(words))
            seen = np.fromiter(chain(learned.values(), others.values()), dtype=np.int64, count=len(words))
            return pd.DataFrame({"word": b" ".join(words).decode().split(" "), "count": counts, "seen": seen})

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                (learned if learn else others).update(words_of(text))
                if len(learned) + len(others) >= HELD_WORDS:
                    yield counted()
                    learned.clear()
                    others.clear()
        if learned or others:
            yield counted()

    found = rows.mapInPandas(count, "word string, count long, seen long")
    return found.groupBy("word").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))


def rarer_words(chunks: DataFrame, frequent: Broadcast) -> DataFrame:
    """The words of each chunk of texts that are not among the frequent ones; a word may come more than once."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, texts in batch.groupby("chunk")["text"]:
                found = set().union(*map(words_of, texts)) - frequent.value.keys()
                if found:
                    yield pd.DataFrame({"words_of": chunk, "word": [w.decode() for w in found]})

    return chunks.mapInPandas(find, "words_of long, word string")


def id_counts(counts: DataFrame, ranks: dict[bytes, int], texts: int) -> np.ndarray:
    """How often each subword id stands in the counted words, and the end last.  As long as the vocabulary."""
    size, opens = max(ranks.values()) + 2, opening_ids(ranks)
    shared = counts.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, total = WordIds(shared.value), np.zeros(size)
        for batch in batches:
            if len(batch):
                found = ids.of_all([w.encode() for w in batch["word"]])
                total += np.bincount(found, batch["count"].to_numpy()[np.cumsum(opens[found]) - 1], minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "count": total[used].astype(np.int64)})

    rows = counts.mapInPandas(count, "id int, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    total = np.zeros(size)
    total[rows["id"]] = rows["count"]
    total[-1] = texts
    return total


def sample_windows(docs: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """Rows of ``WINDOW`` + 1 ids, spread evenly over up to ``SAMPLE_TEXTS`` texts picked by hash."""
    end = max(ranks.values()) + 1
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    picked = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS).select(F.col("id").alias("picked")).distinct()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds(shared.value)
        for _, words in chunks_of(batches):
            found = []
            for w in words:
                text = np.concatenate([[end], ids.of_all(w), np.full(WINDOW, end)]).astype("<i4")
                starts = np.unique(np.linspace(0, len(text) - WINDOW - 1, SAMPLE_WINDOWS).astype(int))
                found += [text[s : s + WINDOW + 1].tobytes() for s in starts]
            yield pd.DataFrame({"ids": found})

    # At most SAMPLE_TEXTS ids are sent to every task.
    chosen = docs.join(F.broadcast(picked), F.col("id") == F.col("picked"), "left_semi").select("text")
    rows = chosen.mapInPandas(cut, "ids binary").toPandas()["ids"]
    return np.frombuffer(b"".join(sorted(rows)), dtype="<i4").reshape(-1, WINDOW + 1)


def fit_in_task(spark: SparkSession, model: Attention, windows: np.ndarray) -> Attention:
    """Train on the bounded sample in one task, which keeps to the processor threads that Spark grants it."""
    shared = spark.sparkContext.broadcast((model, windows))

    def fit(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"model": [pickle.dumps(train(*shared.value))]})

    return pickle.loads(spark.range(1, numPartitions=1).mapInPandas(fit, "model binary").first()[0])


def text_windows(words: list[bytes], ids: WordIds, end: int) -> np.ndarray:
    """Rows of ``WINDOW`` + 1 ids in which every id of the text, and its end, follows others at least once.

    The last row reaches back into the one before; only texts shorter than a row are filled up with ends.
    """
    text = np.concatenate([[end], ids.of_all(words), [end]]).astype(np.int32)
    text = np.append(text, np.full(max(0, WINDOW + 1 - len(text)), end, dtype=np.int32))
    starts = np.minimum(np.arange(0, len(text) - 1, WINDOW), len(text) - WINDOW - 1)
    return text[starts[:, None] + np.arange(WINDOW + 1)]


def fit_everywhere(texts: DataFrame, model: Attention, ranks: dict[bytes, int]) -> Attention:
    """Go on fitting in every task with the whole of its own texts, and average the changes.

    A row of weights changes by the mean over tasks, each counted by how often it used the row: an id's
    vector by the places where the task read the id, all others by the task's windows.  Spark adds the
    changes up; what returns is as large as the model, whatever the size of the corpus.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model, ranks))
    numbers = [f"d{i}" for i in range(WIDTH)]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, ranks = shared.value
        ids, held, count = WordIds(ranks), [], 0
        old = as_rows(model.weights)

        def changes() -> pd.DataFrame:
            windows = np.concatenate(held)
            new = as_rows(train(model, windows, steps=-(-len(windows) // 128), rate=0.002).weights)
            used = np.full(len(old), len(windows))
            used[: len(model.classes)] = np.bincount(windows[:, :-1].ravel(), minlength=len(model.classes))
            rows = np.flatnonzero(used)
            change = (new[rows] - old[rows]) * used[rows, None]
            return pd.DataFrame(change.astype(np.float64), columns=numbers).assign(row=rows, used=used[rows])

        for batch in batches:
            for text in batch["text"]:
                windows = text_windows(words_of(text), ids, model.end)
                for start in range(0, len(windows), HELD_WINDOWS):
                    held.append(windows[start : start + HELD_WINDOWS])
                    count += len(held[-1])
                    if count >= HELD_WINDOWS:
                        yield changes()
                        held, count = [], 0
        if held:
            yield changes()

    found = texts.select("text").mapInPandas(fit, ", ".join(f"{n} double" for n in numbers) + ", row int, used long")
    mean = found.groupBy("row").agg(*[(F.sum(n) / F.sum("used")).alias(n) for n in numbers]).toPandas()
    rows = as_rows(model.weights)
    rows[mean["row"]] += mean[numbers].to_numpy()
    return replace(model, weights=from_rows(rows, model.weights))


def _subwords(flat: np.ndarray, lengths: np.ndarray, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts one after another, each text's number of ids, and where each word or end starts.

    ``flat`` has a number for each word and end, ``lengths`` how many of them a text has, ``pieces`` their ids.
    """
    sizes = np.array([len(p) for p in pieces])
    first = np.cumsum(sizes) - sizes
    taken = sizes[flat]
    after = np.cumsum(taken)
    ids = np.concatenate(pieces)[np.repeat(first[flat] - after + taken, taken) + np.arange(after[-1])]
    return ids, np.diff(after[np.cumsum(lengths) - 1], prepend=0), after - taken


def word_chances(scorer: Scorer, flat: np.ndarray, lengths: np.ndarray, pieces: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each word and end after the words before it; arguments as for ``_subwords``.

    A word's first id is one of those that open something, and after its last one something else opens.
    """
    ids, sizes, first = _subwords(flat, lengths, pieces)
    logs, opening = scorer.score(ids, sizes)
    opening = opening[first]
    closing = np.append(opening[1:], 0.0)
    closing[np.cumsum(lengths) - 1] = 0
    return np.add.reduceat(logs, first) - opening + closing


class ChunkReader:
    """Scores the texts of a chunk, given the corpus counts of its rarer words; keeps the model from chunk to chunk."""

    def __init__(self, shared: Broadcast, frequent: Broadcast, ends: int, size: float):
        self.shared, self.frequent, self.ends, self.size = shared, frequent, ends, size

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer(self.shared.value[0])

    @cached_property
    def ids(self) -> WordIds:
        return WordIds(self.shared.value[1])

    @cached_property
    def opens(self) -> np.ndarray:
        return opening_ids(self.shared.value[1])

    def pieces(self, words: list[bytes]) -> list[np.ndarray]:
        ids = self.ids.of_all(words)
        starts = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)]
        return [ids[a:b] for a, b in pairwise(starts)]

    def read(self, texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        found = [words_of(t) for t in texts["text"]]
        # Words are numbered as they come; the number after the last one is the end of a text.
        known, sizes = defaultdict(int), np.array([len(w) for w in found])
        known.default_factory = known.__len__
        flat = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), dtype=np.int64, count=sizes.sum())
        flat, lengths = np.insert(flat, np.cumsum(sizes), len(known)), sizes + 1
        pieces = [*self.pieces(list(known)), np.array([self.scorer.model.end], dtype=np.int32)]
        attention = word_chances(self.scorer, flat, lengths, pieces)
        # A word without a corpus count stands nowhere else, so its own text tells whether it was learned.
        times = np.bincount(flat, np.repeat(texts["learn"].to_numpy(dtype=np.int64), lengths), minlength=len(known) + 1).astype(np.int64)
        counted = self.frequent.value | dict(zip(map(str.encode, counts["word"]), counts["count"]))
        times[:-1] = [counted.get(w, own) for w, own in zip(known, times.tolist())]
        times[-1] = self.ends
        shares = (times + SMOOTHING) / self.size
        first = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "id": texts["id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat((times > 0).astype(np.int64)[flat], first),
            "base_score": np.add.reduceat(np.log10(shares)[flat], first),
            "score": np.add.reduceat(np.log10((10**attention + shares[flat]) / 2), first),
        })


def score_texts(docs: DataFrame, learn: Column, ranks: dict[bytes, int], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Rows where ``learn`` holds are the training texts.  Both scores are log10 probabilities of the
    whole text with its end.  Null texts are empty: an end alone.  Repeated rows are texts of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = rows.where("learn")
    texts, ends = rows.agg(F.count("*"), F.count_if("learn")).first()
    counts = stored(count_words(rows), "word_counts")
    words, distinct, places = counts.agg(*(F.coalesce(f, F.lit(0)) for f in (F.sum("count"), F.count_if(F.col("count") > 0), F.sum("seen")))).first()
    total, vocabulary = words + ends, distinct + (ends > 0)
    size = float(total + SMOOTHING * (vocabulary + 1))

    windows = sample_windows(training, ranks)
    start = fresh_model(id_counts(counts.where("count > 0"), ranks, ends), opening_ids(ranks), spread=0.2 if len(windows) else 0.0)
    model = fit_everywhere(training, fit_in_task(spark, start, windows), ranks)

    top = counts.orderBy(F.desc("seen"), "word").limit(FREQUENT).toPandas()
    frequent = spark.sparkContext.broadcast(dict(zip(map(str.encode, top["word"]), top["count"].tolist())))
    reader = ChunkReader(spark.sparkContext.broadcast((model, ranks)), frequent, ends, size)
    number = max(1, -(-places // CHUNK_WORDS), -(-texts // CHUNK_TEXTS))
    # Both uses of the chunks read one shuffle of the texts.
    chunks = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(number))).repartition("chunk")
    counted = rarer_words(chunks, frequent).join(counts.where("seen > 1").select("word", "count"), "word")
    scored = chunks.groupBy("chunk").cogroup(counted.groupBy("words_of")).applyInPandas(
        lambda texts, counts: reader.read(texts, counts), "id string, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
