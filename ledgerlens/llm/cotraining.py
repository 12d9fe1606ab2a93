"""Quality classifier by co-training: two views of a document teach each other.

One view is the text: its words, and its form (shares of symbols, repeats, letters and the like).
The other is what is recorded about the page, such as its language and source. Each view has a
naive Bayes classifier, which needs no more than the number of good and of bad documents that have
each feature. In every round each view labels all unlabelled documents that it is sure of, and
the other one counts these too. Views are calibrated on labels they never learn from, and in
the end their evidence is added up to score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts
from ledgerlens.llm.quality_rules import Text
from ledgerlens.session import materialised

#: Most labelled documents that the classifiers are fitted on.
MAX_FIT = 20_000
ROUNDS = 4
#: How sure a view must be to label a document for the other one.
SURE = 0.98
#: Features are told apart by hash, in a table of this many places for each kind.
PLACES = 1 << 16
#: Kinds of features in each view.
VIEWS = (("words", "form"), ("page",))
KINDS = [kind for view in VIEWS for kind in view]


def word_features(text: Text) -> list[int]:
    """Places of the different words, in lower case."""
    return sorted({zlib.crc32(w) % PLACES for w in set(text.data.lower().split())})


def form_features(text: Text) -> list[int]:
    """Twelve measures of the text, each in up to 16 steps; none without a word."""
    n = text.n_words
    if not n:
        return []
    letters, lines = text.solid.decode("utf-8", "replace"), max(len(text.lines), 1)
    measures = [
        np.log2(n),
        text.word_chars / n,
        text.n_symbols / n * 20,
        text.n_dup_lines / lines * 15,
        text.n_repeat_words / n * 15,
        len(set(text.words)) / n * 15,
        sum(map(str.isalpha, letters)) / len(letters) * 15,
        sum(map(str.isupper, letters)) / len(letters) * 15,
        sum(map(str.isdigit, letters)) / len(letters) * 15,
        sum(w.isalnum() for w in text.words) / n * 15,
        np.log2(n / lines),
        len(zlib.compress(text.data, 1)) / len(text.data) * 15,
    ]
    return [16 * i + int(min(max(m, 0), 15)) for i, m in enumerate(measures)]


def page_features(values: Sequence[str | None]) -> list[int]:
    """Places of the page's recorded values, a missing one included."""
    return [zlib.crc32(f"{i}:{value}".encode()) % PLACES for i, value in enumerate(values)]


def features(docs: DataFrame, page_columns: int) -> DataFrame:
    """``doc_id``, ``label``, ``held`` and the places of each kind of feature, for every row.

    ``docs`` has ``doc_id``, ``text``, ``label``, ``held`` and then the page's columns.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = [Text(t.as_py() or b"") for t in batch.column(1).cast(pa.large_binary())]
            pages = zip(*(c.to_pylist() for c in batch.columns[4:])) if page_columns else [()] * len(texts)
            found = [map(word_features, texts), map(form_features, texts), map(page_features, pages)]
            packed = [pa.array([np.array(places, "<u2").tobytes() for places in kind], pa.binary()) for kind in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), *packed], ["doc_id", "label", "held", *KINDS])

    return map_texts(docs, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, held boolean, " + ", ".join(f"{k} binary" for k in KINDS))


def _places(column) -> tuple[np.ndarray, np.ndarray]:
    """All places in a column of features, and the row that each belongs to."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<u2"), np.repeat(np.arange(len(rows)), [len(r) // 2 for r in rows])


def evidence(columns: Sequence, tables: Sequence[np.ndarray]) -> np.ndarray:
    """One row for each document: the mean log ratio of its features, for each kind."""
    out = []
    for column, table in zip(columns, tables):
        places, rows = _places(column)
        n = np.bincount(rows, minlength=len(column))
        out.append(np.bincount(rows, table[places], len(column)) / np.maximum(n, 1))
    return np.column_stack(out)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic classifier, the last for the constant, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w


@dataclass
class Counts:
    """Documents of each label (bad, good), and how many of them have each feature of each kind."""

    docs: np.ndarray
    having: np.ndarray

    @staticmethod
    def none() -> Counts:
        return Counts(np.zeros((len(KINDS), 2)), np.zeros((len(KINDS), 2, PLACES)))

    def log_ratios(self, taught: Counts) -> list[np.ndarray]:
        """How much each feature speaks for good, for each kind, with the documents ``taught`` by the other view."""
        share = (self.having + taught.having + 1) / (self.docs + taught.docs + 2)[..., None]
        return list(np.log(share[:, 1]) - np.log(share[:, 0]))


@dataclass
class Model:
    tables: list[np.ndarray]
    #: Calibration of each view's evidence.
    weights: list[np.ndarray]
    prior: float

    def log_odds(self, columns: Sequence) -> list[np.ndarray]:
        """Log odds that each document is good, by each view."""
        seen, out, start = evidence(columns, self.tables), [], 0
        for view, w in zip(VIEWS, self.weights):
            out.append(seen[:, start : start + len(view)] @ w[:-1] + w[-1])
            start += len(view)
        return out


def _count(rows: DataFrame, model: Model | None = None, sure: float = SURE) -> Counts:
    """Counts over ``rows`` by their own labels, or by those that each view of ``model`` gives the other."""
    least = np.log(sure / (1 - sure))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = Counts.none()
        for batch in batches:
            columns = batch.columns[1:]
            if model is None:
                labels = [batch.column(0).to_numpy(zero_copy_only=False)] * 2
            else:
                # 2 stands for no label. Each view learns from the other's.
                labels = [np.where(odds > least, 1, np.where(odds < -least, 0, 2)) for odds in model.log_odds(columns)][::-1]
            of_kind = [said for view, said in zip(VIEWS, labels) for _ in view]
            for k, (column, said) in enumerate(zip(columns, of_kind)):
                places, rows_of = _places(column)
                for label in (0, 1):
                    total.docs[k, label] += (said == label).sum()
                    total.having[k, label] += np.bincount(places[said[rows_of] == label], minlength=PLACES)
        flat = np.concatenate([total.having.ravel(), total.docs.ravel()]).astype(np.int64)
        slots = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(flat[slots])], ["slot", "n"])

    summed = rows.select("label", *KINDS).mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    # At most one row for each place, kind and label.
    got, out = summed.toPandas(), Counts.none()
    flat = np.zeros(out.having.size + out.docs.size)
    flat[got["slot"].to_numpy(int)] = got["n"].to_numpy(float)
    return Counts(flat[out.having.size :].reshape(out.docs.shape), flat[: out.having.size].reshape(out.having.shape))


def co_train(seen: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> Model | None:
    """Classifiers of both views that taught each other over all of ``seen``, as ``features`` gives it.

    None without a labelled document. Each round reads the features once and gathers only counts.
    """
    labelled, pool = seen.where("label is not null"), seen.where("label is null")
    held = labelled.where("held").select("label", *KINDS).toArrow().combine_chunks()
    known, taught = _count(labelled.where("not held")), Counts.none()
    y = held.column(0).to_numpy().astype(float)
    good, bad = known.docs[0, 1] + y.sum(), known.docs[0, 0] + (1 - y).sum()
    if not good + bad:
        return None
    columns = [c.combine_chunks() for c in held.columns[1:]]
    for i in range(rounds + 1):
        tables = known.log_ratios(taught)
        x, weights, start = evidence(columns, tables), [], 0
        for view in VIEWS:
            weights.append(fit(x[:, start : start + len(view)], y))
            start += len(view)
        model = Model(tables, weights, float(np.log((good + 1) / (bad + 1))))
        if i < rounds:
            taught = _count(pool, model, sure)
    return model


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    page_columns: Sequence[str] = ("lang", "source"),
    max_fit: int = MAX_FIT,
    rounds: int = ROUNDS,
    sure: float = SURE,
) -> DataFrame:
    """Probability that each row of ``docs`` is good, learnt from ``labels`` (``id_column``, 0 or 1).

    Returns ``doc_id``, ``text_score``, ``page_score``, ``score`` (both views) and ``good``
    (``score`` of a half or more). At most ``max_fit`` labels are used, those with the smallest hashes
    of their ids, a fifth of them for calibration. All other documents can be labelled by the views,
    and every row is scored.

    Null texts and null page columns are values like any other. Rows that repeat an id are
    scored each. Of several labels for one id the smallest counts. Labels that are null, or whose
    document is missing, teach nothing; without any label all scores are a half.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    order = F.xxhash64("doc_id")
    sample = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(order, "doc_id").limit(max_fit)
    picked = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), *[F.col(c).cast("string").alias(f"page{i}") for i, c in enumerate(page_columns)]
    )
    # The sample has at most max_fit rows of two numbers.
    told = picked.join(F.broadcast(sample), "doc_id", "left").select(
        "doc_id", "text", "label", (F.pmod(order, F.lit(5)) == 4).alias("held"), *[f"page{i}" for i in range(len(page_columns))]
    )
    seen = materialised(features(told, len(page_columns)), "document-features")
    model = co_train(seen, rounds, sure)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            scores = (np.full(batch.num_rows, 0.5),) * 3
            if model and batch.num_rows:
                text, page = model.log_odds(batch.columns[1:])
                # Taken as independent given the label, the views' odds multiply, once the share of good documents that both start from is taken off.
                scores = [1 / (1 + np.exp(-np.clip(odds, -30, 30))) for odds in (text, page, text + page - model.prior)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores), pa.array(scores[2] >= 0.5)], ["doc_id", "text_score", "page_score", "score", "good"])

    kind = seen.schema["doc_id"].dataType.simpleString()
    return seen.select("doc_id", *KINDS).mapInArrow(run, f"doc_id {kind}, text_score double, page_score double, score double, good boolean")
