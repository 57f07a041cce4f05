"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language. An unseen
word scores by its character n-grams: the longest length of which the model
knows any, down to single characters. A text's language is the one with the
highest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.tables import in_small_batches, read_table, stored
from covisit.llm.text_arrays import text_chunks, word_codes
from covisit.llm.tokens import release_tokenizers

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
NOT_LETTERS = r"[^\p{L}]+"
LONGEST_GRAM = 5
# A text scores as if it had no more words than this, so that long texts keep a
# score that tells how clear their language is.
SCORED_WORDS = 20
# Words whose scores a worker process remembers; beyond it they are computed anew.
REMEMBERED_WORDS = 150_000


class LanguageModel:
    """Log frequencies of words and n-grams: one table with a row for each, over
    languages, and the row of each key. Every worker process holds the model, so its
    numbers are kept together."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self.words = {word: row for row, word in enumerate(words)}
        self.grams = {gram: row for row, gram in enumerate(grams, len(words))}
        self.table = np.array([*words.values(), *grams.values()], np.float32).reshape(
            len(words) + len(grams), len(languages))
        self.forget()

    def forget(self) -> None:
        """Start the remembered scores anew: the row of each word, and the rows."""
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages) + 1), np.float32)

    def letters_score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.table[known]
        marked = f"<{word}>"
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.table[self.grams[g]] for g in (marked[i:i + size] for i in range(len(marked) - size + 1))
                     if g in self.grams]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def word_score(self, word: str) -> np.ndarray:
        """Scores of a word by language, and how many words it counts as: text
        between white space may hold no letters, or several runs of them."""
        runs = LETTERS.findall(word.lower())
        score = np.zeros(len(self.languages) + 1, np.float32)
        for run in runs:
            score[:-1] += self.letters_score(run)
        score[-1] = len(runs)
        return score

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The scores of distinct words, one row for each."""
        if len(self.known) >= REMEMBERED_WORDS:
            self.forget()
        new = [word for word in words if word not in self.known]
        if new:
            rows = np.empty((len(new), self.scores.shape[1]), np.float32)
            for row, word in enumerate(new):
                rows[row] = self.word_score(word)
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, rows])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how likely it is among those known."""
        words, codes, offsets = word_codes(text)
        table = self.word_scores(words).astype(np.float64)
        sums = np.zeros((len(text), len(self.languages) + 1))
        filled = offsets[1:] > offsets[:-1]
        if len(codes):
            for column in range(sums.shape[1]):
                sums[filled, column] = np.add.reduceat(table[:, column][codes], offsets[:-1][filled])
        count = sums[:, -1]
        if not self.languages:
            return [UNKNOWN] * len(text), np.zeros(len(text))
        scores = sums[:, :-1] * (np.minimum(count, SCORED_WORDS) / np.maximum(count, 1))[:, None]
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        best = scores.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, count)]
        return names, np.where(count > 0, 1 / likely.sum(axis=1), 0.0)


def _log_frequencies(counts: DataFrame, key: str, total: dict[str, int], languages: list[str],
                     limit: int) -> dict[str, np.ndarray]:
    """The ``limit`` most frequent keys of each language with their smoothed log
    frequency in all languages."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    top = counts.withColumn("place", place).groupBy(key).agg(
        F.min("place").alias("best"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
    ).where(F.col("best") <= limit)
    base = np.log([total.get(lang, 0) + limit for lang in languages])
    return {row[key]: (np.log([row["by"].get(lang, 0) + 0.5 for lang in languages]) - base).astype(np.float32)
            for row in top.select(key, "by").toLocalIterator()}


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id", texts_per_language: int = 2000, words_per_language: int = 20_000,
                       grams_per_length: int = 10_000) -> LanguageModel:
    """Learn from labelled texts; rows without text or language are left out.

    About ``texts_per_language`` texts of each language are read, chosen by a
    hash of id and text. The model keeps the most frequent words and, for each
    length, n-grams of every language; an unseen word always has n-grams to fall back to."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                           F.col(id_col).alias("id")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages
                                        for x in (lang, texts_per_language / sizes[lang])]), F.col("lang"))
    chosen = rows.where(F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / float(1 << 53) < share)
    counts = stored(chosen.select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word"))
                    .where("word != ''").groupBy("word", "lang").agg(F.count("*").alias("n")), "language-words")
    total = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    known = _log_frequencies(counts, "word", total, languages, words_per_language)
    marked = counts.select("lang", "n", F.concat(F.lit("<"), "word", F.lit(">")).alias("marked"))
    grams: dict[str, np.ndarray] = {}
    for size in range(1, LONGEST_GRAM + 1):
        places = F.sequence(F.lit(1), F.length("marked") - size + 1)
        cut = (marked.where(F.length("marked") >= size)
               .select("lang", "n", F.explode(F.transform(places, lambda i: F.substring("marked", i, F.lit(size))))
                       .alias("gram"))
               .groupBy("gram", "lang").agg(F.sum("n").alias("n")))
        grams |= _log_frequencies(cut, "gram", total, languages, grams_per_length)
    return LanguageModel(languages, known, grams)


def predict_language(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``lang_pred`` and ``lang_score`` (0 to 1) added,
    replacing columns of these names. Texts that are null or have no letters, and
    all texts if the model has learned no language, are ``und`` with score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "lang_score")
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tokenizers()
        # Null texts become empty in the second column alone, which shares the text.
        doubled = (batch.append_column("text for language", batch.column(text_col)) for batch in batches)
        for chunk in text_chunks(doubled, "text for language"):
            names, scores = shared.value.predict(chunk.column("text for language"))
            kept = chunk.drop_columns(["text for language"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*kept.schema.names, "lang_pred", "lang_score"])

    return in_small_batches(documents).mapInArrow(predict, schema)


def predicted_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document. Three quarters of the documents, by a
    checksum of their ids, may be learned from; the rest are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.where(~held_out))
    return (predict_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
