"""A hierarchical Pitman-Yor language model of words and their spelling.

Restaurants form a tree. Each preceding word is a context with a restaurant of
its own, where the words that follow it sit. Its tables are customers of the
corpus restaurant, and each table of that orders a dish from the spelling
model, which spells it byte by byte: one restaurant for each context of the
last three bytes, sharing parents for two, one and no byte. So frequent words
and pairs are learnt as such, and new words are judged by how they are spelt.
A text that is scored has a restaurant, too, whose parents are the contexts:
what it said so far tells in what follows.

Preceding words share 4,096 contexts by their hash, so that the totals of all
restaurants stay small enough to send to every task.

Seating is sampled. In each round the customers of a dish sit down anew, one
after another, given the tables of all others in the last round. Predictive
probabilities are averaged over rounds. Words, their contexts and the texts
stay distributed; only the spelling model and the restaurants' totals, whose
sizes are bounded, are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import hash_words, mix, slices, word_bounds
from reelstat.session import work_dir

#: Contexts see the low five bits of a byte, which tell the letters apart.
_CLASS, _LEVELS, _SIGNS = 32, 3, 257
#: Restaurants for preceding words.
CONTEXTS = 1 << 12
CONCENTRATION = 1.0
#: Of a text's own restaurant.
TEXT_CONCENTRATION, TEXT_DISCOUNT = 30.0, 0.9
#: Passes over the vocabulary, the first with one table for each dish, and rounds of seating in the spelling model for each.
PASSES, ROUNDS = 3, 6
#: Bytes of text that are scored together; each word is looked up once for them.
BLOCK_BYTES = 10_000_000
#: How often a word follows a context. Higher numbers take several records.
_FOLLOWS = np.dtype([("context", "<u2"), ("n", "u1")])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _ranges(starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after another."""
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


def _opened(size: np.ndarray, seated: np.ndarray, laid: np.ndarray, base: np.ndarray, pull: np.ndarray,
            discount: float, random: np.random.Generator) -> np.ndarray:
    """How many tables the next ``size`` customers of each dish open.

    Whether a customer opens one depends on those before only. So all are
    drawn at once, again and again with the same random numbers, until nothing
    changes: the same as seating them in turn.
    """
    first, luck, opens = np.cumsum(size) - size, random.random(size.sum()), np.zeros(size.sum(), bool)
    steady, slope = np.repeat((pull + discount * laid) * base, size), np.repeat(discount * base, size)
    rest = _ranges(seated, size) - np.repeat(discount * laid, size)
    while True:
        before = np.cumsum(opens) - opens
        before -= np.repeat(before[first], size)
        new = steady + slope * before
        drawn = luck * (rest - discount * before + new) < new
        if np.array_equal(drawn, opens):
            return np.add.reduceat(opens, first, dtype=np.int64)
        opens = drawn


def seat(customers: np.ndarray, base: np.ndarray, pull: np.ndarray, discount: float,
         random: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers one after another and return its number of tables.

    ``base`` is the parent's probability of the dish, ``pull`` the
    concentration and the discounts of all other dishes' tables. Until a new
    table is opened, its chance only falls. So where it is small, the next
    customer who might open one is drawn by the present chance, and does so by
    the ratio of the chances: the same as asking every customer, in fewer steps.
    """
    tables = np.ones(len(customers), np.int64)
    at = np.flatnonzero(customers > 1)
    n, base, pull = customers[at], np.maximum(base[at], 1e-290), np.broadcast_to(pull, len(customers))[at]
    seated, laid = np.ones(len(at), np.int64), np.ones(len(at), np.int64)
    while len(at):
        new, rest = (pull + discount * laid) * base, seated - discount * laid
        often = new > rest / 12
        if often.any():
            size = np.minimum(np.minimum(seated, 4096), n - seated)[often]
            laid[often] += _opened(size, *(x[often] for x in (seated, laid, base, pull)), discount, random)
            seated[often] += size
        seldom = np.flatnonzero(~often)
        new, rest = new[seldom], rest[seldom]
        wait = np.log1p(-random.random(len(seldom))) / -np.log1p(new / rest)
        seated[seldom] += np.minimum(wait, (n - seated)[seldom]).astype(np.int64)
        laid[seldom] += (seated < n)[seldom] & (
            random.random(len(seldom)) * ((seated - discount * laid)[seldom] + new) < rest + new)
        seated[seldom] += 1
        tables[at] = laid
        on = seated < n
        at, n, base, pull, seated, laid = at[on], n[on], base[on], pull[on], seated[on], laid[on]
    return tables


def discount_of(ones: float, twos: float) -> float:
    """The discount that fits the numbers of dishes with one and with two customers."""
    return float(np.clip(ones / max(ones + 2 * twos, 1), 0.05, 0.95))


def fit_spelling(code: np.ndarray, count: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Average predictive probabilities by context and sign, from counts by context * signs + sign."""
    levels, total = [], np.full((1, _SIGNS), 1 / _SIGNS)
    tables = [None] * (_LEVELS + 1)
    average = np.zeros((_CLASS**_LEVELS, _SIGNS), np.float32)
    predicted = [total] * (_LEVELS + 1)
    for turn in range(ROUNDS):
        # From the longest contexts down: the tables of a level are customers of its parents.
        levels, context, sign, n = [], code // _SIGNS, code % _SIGNS, count
        for level in range(_LEVELS, -1, -1):
            discount = discount_of(np.count_nonzero(n == 1), np.count_nonzero(n == 2))
            if tables[level] is None or len(tables[level]) != len(n):
                tables[level] = np.ones(len(n), np.int64)
            own = np.bincount(context, tables[level], _CLASS**level)
            parent = predicted[level - 1] if level else total
            up = context % max(1, _CLASS**(level - 1)) if level else np.zeros(len(n), np.int64)
            pull = CONCENTRATION + discount * (own[context] - tables[level])
            tables[level] = seat(n, parent[up % len(parent), sign], pull, discount, random)
            levels.append((level, discount, context, sign, n, tables[level]))
            key, place = np.unique(up * _SIGNS + sign, return_inverse=True)
            n = np.bincount(place, tables[level]).astype(np.int64)
            context, sign = key // _SIGNS, key % _SIGNS
        above = total
        for level, discount, context, sign, n, t in reversed(levels):
            size = _CLASS**level
            seated, laid = np.bincount(context, n, size), np.bincount(context, t, size)
            here = np.tile(above, (size // len(above), 1)).astype(np.float32)
            here *= ((CONCENTRATION + discount * laid) / (CONCENTRATION + seated))[:, None].astype(np.float32)
            here[context, sign] += (n - discount * t) / (CONCENTRATION + seated[context])
            predicted[level] = above = here
        if turn >= ROUNDS // 2:
            average += above / (ROUNDS - ROUNDS // 2)
    return average


def _spelt(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (context * signs + sign) of words and their ends, and where each word's begin."""
    size = ends - starts + 1
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(first, size)
    place = np.repeat(starts, size) + at
    last = at == np.repeat(size - 1, size)
    data = np.concatenate([_LOWER[data], np.zeros(1, np.uint8)]).astype(np.int64)
    context = np.zeros(len(at), np.int64)
    for back in range(_LEVELS, 0, -1):
        context = context * _CLASS + np.where(at >= back, data[np.maximum(place - back, 0)] % _CLASS, 0)
    return context * _SIGNS + np.where(last, 0, data[place] + 1), first


def _compact(model: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a model and each context's row, to send less to the tasks.

    Contexts that were never seen have the row of their parent.
    """
    context = np.arange(len(model))
    new = np.ones(len(model), bool)
    new[code // _SIGNS] = False
    _, first, parent = np.unique(context[new] % _CLASS**(_LEVELS - 1), return_index=True, return_inverse=True)
    source = context.copy()
    source[new] = context[new][first][parent]
    kept, place = np.unique(source, return_inverse=True)
    return place.astype(np.int32), model[kept]


def _spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The probability with which the model spells each word."""
    if not len(starts):
        return np.zeros(0)
    codes, first = _spelt(data, starts, ends)
    return np.exp(np.maximum(np.add.reduceat(np.log(
        model[1][model[0][codes // _SIGNS], codes % _SIGNS].astype(float)), first), -700))


def _seated_text(words: np.ndarray, size: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, its words read and seated in order.

    ``size`` has the texts' numbers of words, ``shared`` the parents'
    probability of each word. Whether a word opens a table depends on those
    before it only. So all are drawn at once, again and again with the same
    random numbers, until nothing changes: the same as seating them in turn.
    """
    first = np.cumsum(size) - size
    text, place = np.repeat(np.arange(len(size)), size), np.arange(len(words))
    read = place - np.repeat(first, size)
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    begin = np.maximum.accumulate(np.where(new, place, 0))
    seen = np.empty(len(words), np.int64)
    seen[order] = place - begin
    # Drawn from the text itself, so that equal texts have equal scores.
    random = mix(words + mix(read.astype(np.uint64) + np.uint64(1))) / 2.0**64
    opens, own = seen == 0, np.empty(len(words), np.int64)
    while True:
        laid = np.cumsum(opens) - opens
        pull = (TEXT_CONCENTRATION + TEXT_DISCOUNT * (laid - np.repeat(laid[first], size))) * shared
        of_word = np.cumsum(opens[order]) - opens[order]
        own[order] = of_word - of_word[begin]
        chance = pull + seen - TEXT_DISCOUNT * own
        drawn = (seen == 0) | (random * chance < pull)
        if np.array_equal(drawn, opens):
            return np.bincount(text, np.log10(np.maximum(chance / (TEXT_CONCENTRATION + read), 1e-300)), len(size))
        opens = drawn


def _buffer(column: pa.Array, dtype: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all binary entries in a row, and where each entry's begin and the last's end."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary entries that hold the values between each two offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.dtype.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


class _Block:
    """The words of some texts, each text followed by an end (an empty word), and their contexts."""

    def __init__(self, texts: pa.Array):
        parts, begun = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint8))], 0
        for _, data, offsets in slices(texts):
            starts, ends = word_bounds(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            parts.append((np.insert(hash_words(data, starts, ends), bounds[1:], 0),
                          np.insert(starts, bounds[1:], offsets[1:]) + begun,
                          np.insert(ends - starts, bounds[1:], 0), np.diff(bounds) + 1, data))
            begun += len(data)
        tokens, starts, lengths, self.size, self.data = map(np.concatenate, zip(*parts, strict=True))
        self.words, first, self.word = np.unique(tokens, return_index=True, return_inverse=True)
        self.starts, self.ends = starts[first], starts[first] + lengths[first]
        before = np.concatenate([np.zeros(1, np.uint64), tokens[:-1]])[:len(tokens)]
        pairs, self.pair = np.unique(self.word * CONTEXTS + (mix(before) % np.uint64(CONTEXTS)).astype(np.int64),
                                     return_inverse=True)
        self.context = pairs % CONTEXTS
        #: Where each word's pairs begin; they are sorted by context.
        self.bounds = np.searchsorted(pairs, np.arange(len(self.words) + 1) * CONTEXTS)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Rows read back from a table in the shared work folder, which takes less room than a checkpoint."""
    path = work_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed into blocks of about ``BLOCK_BYTES`` of text, each a compressed table."""
    kept, room, number = [], BLOCK_BYTES, TaskContext.get().partitionId() << 32

    def packed() -> pa.RecordBatch:
        table, sink = pa.Table.from_batches(kept), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table.combine_chunks())
        return pa.record_batch({"block": [number], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        ends = _buffer(batch.column("text").cast(pa.large_string()).fill_null(""), np.uint8)[1][1:]
        first = 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, done + room, "right")), first + (not kept))
            if last > first:
                kept.append(batch.slice(first, last - first))
                room -= int(ends[last - 1] - done)
            if last < len(batch):
                yield packed()
                kept, room, number = [], BLOCK_BYTES, number + 1
            first = last
    if kept:
        yield packed()


def _follows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their contexts and counts in the training texts."""
    for batch in batches:
        for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts"), strict=True):
            table = pa.ipc.open_stream(texts.as_buffer()).read_all().combine_chunks()
            found = _Block(pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks))
            n = np.bincount(found.pair, np.repeat(table.column("learnt").to_numpy(), found.size), len(found.context)).astype(np.int64)
            records = np.maximum(-(-n // 255), 1)
            begin = np.concatenate([[0], np.cumsum(records)])
            follows = np.zeros(begin[-1], _FOLLOWS)
            follows["context"] = np.repeat(found.context, records)
            follows["n"] = 255
            follows["n"][begin[1:] - 1] = n - 255 * (records - 1)
            of_word = np.diff(np.concatenate([[0], np.cumsum(n)])[found.bounds])
            size = found.ends - found.starts
            letters = _LOWER[found.data[_ranges(found.starts, size)]]
            whole = pa.record_batch({
                "word": _binary(letters, np.concatenate([[0], np.cumsum(size)])), "hash": found.words.view(np.int64), "n": of_word,
                "block": np.full(len(size), block), "follows": _binary(follows, begin[found.bounds])})
            for i in range(0, len(whole), 20_000):
                yield whole.slice(i, 20_000)


class _Seating:
    """Words of the vocabulary and the seating of their customers in all contexts and in the corpus."""

    def __init__(self, batch: pa.RecordBatch):
        self.hash = batch.column("hash").to_numpy()
        self.data, self.offsets = _buffer(batch.column("word"), np.uint8)
        pieces = batch.column("pieces")
        self.block, follows = pieces.flatten().flatten()
        of = np.repeat(np.arange(len(batch)), pieces.value_lengths().to_numpy())
        follows, bounds = _buffer(follows, _FOLLOWS)
        self.piece = np.repeat(np.arange(len(of)), np.diff(bounds))
        self.piece_word = of
        pairs, self.pair = np.unique(of[self.piece] * CONTEXTS + follows["context"], return_inverse=True)
        self.word, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        self.n = np.bincount(self.pair, follows["n"], len(pairs)).astype(np.int64)
        self.tables = np.minimum(self.n, 1)
        self._count()
        self.laid = np.minimum(self.customers, 1)

    def _count(self) -> None:
        self.customers = np.bincount(self.word, self.tables, len(self.hash)).astype(np.int64)

    def spell(self, model: "_Totals") -> None:
        self.spelt = _spelling(self.data, self.offsets[:-1], self.offsets[1:], model.spelling)

    def chance(self, model: "_Totals") -> np.ndarray:
        """The corpus restaurant's probability of each word."""
        return (self.customers - model.discount * self.laid + model.pull * self.spelt) / (CONCENTRATION + model.tables.sum())

    def draw(self, model: "_Totals", random: np.random.Generator) -> None:
        others = np.maximum(model.context_pull[self.context] - model.context_discount * self.tables, CONCENTRATION)
        self.tables = np.minimum(self.n, seat(self.n, self.chance(model)[self.word], others, model.context_discount, random))
        self._count()
        others = np.maximum(model.pull - model.discount * self.laid, CONCENTRATION)
        self.laid = np.minimum(self.customers, seat(self.customers, self.spelt, others, model.discount, random))


class _Totals:
    """What the tasks need to know of all restaurants: tables and customers of each context, tables of the corpus."""

    def __init__(self, seated: np.ndarray, tables: np.ndarray, laid: int, discount: float, context_discount: float, spelling: tuple):
        self.seated, self.tables, self.discount, self.context_discount = seated, tables, discount, context_discount
        self.pull = CONCENTRATION + discount * laid
        self.context_pull = CONCENTRATION + context_discount * tables
        self.spelling = spelling


def _learn(vocabulary: DataFrame, seed: int) -> _Totals:
    """Seat all words in turns; each turn begins with the totals and the spelling model of the last.

    In the first, when nothing is known yet, each dish has one table in each restaurant.
    """
    size = _CLASS**_LEVELS * _SIGNS
    random = np.random.default_rng(seed)
    model = None
    for turn in range(PASSES):

        def order(batches: Iterator[pa.RecordBatch], model=model, turn=turn) -> Iterator[pa.RecordBatch]:
            # Spelling, tables and customers by context; then tables, and pairs and words with one and with two customers.
            total = np.zeros(size + 2 * CONTEXTS + 5, np.int64)
            for batch in batches:
                words = _Seating(batch)
                if model and len(batch):
                    words.spell(model)
                    words.draw(model, np.random.default_rng([seed, turn, abs(int(words.hash[0]))]))
                codes, _ = _spelt(words.data, words.offsets[:-1], words.offsets[1:])
                total[:size] += np.bincount(codes, np.repeat(words.laid, np.diff(words.offsets) + 1), size).astype(np.int64)
                total[size:-5] += np.concatenate([np.bincount(words.context, x, CONTEXTS) for x in (words.tables, words.n)]).astype(np.int64)
                total[-5:] += [words.laid.sum(), *[np.count_nonzero(x == i) for x in (words.n, words.customers) for i in (1, 2)]]
            code = np.flatnonzero(total)
            yield pa.record_batch({"code": code, "n": total[code]})

        # At most one row for each context and sign.
        ordered = vocabulary.mapInArrow(order, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas().sort_values("code")
        code, n = ordered["code"].to_numpy(np.int64), ordered["n"].to_numpy(np.int64)
        totals = np.zeros(2 * CONTEXTS + 5, np.int64)
        totals[code[code >= size] - size] = n[code >= size]
        code, n = code[code < size], n[code < size]
        spelling = (_compact(fit_spelling(code, n, random), code) if len(code) else
                    (np.zeros(_CLASS**_LEVELS, np.int32), np.full((1, _SIGNS), 1 / _SIGNS, np.float32)))
        model = _Totals(totals[CONTEXTS:-5], totals[:CONTEXTS], totals[-5], discount_of(*totals[-2:]), discount_of(*totals[-4:-2]), spelling)
    return model


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                seed: int = 11) -> DataFrame:
    """Learn from the rows that ``learn_from`` allows and score the whole text of every row.

    Returns id, learnt, n_tokens (words and the end), n_known (those that
    occur in training), train_tokens, base_score (log10, from word counts with
    a tenth added to each) and score (log10 probability by the model).
    Null and empty texts have only their end. Null ids are scored, too, and
    repeated rows are scored and learnt from as often as they come. Without
    any training text the model knows nothing but its uniform base.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn_from, F.lit(False)).alias("learnt"),
                       F.col(text_col).alias("text"))
    blocks = _written(rows.mapInArrow(_in_blocks, "block long, texts binary"), "texts")
    vocabulary = _written(
        blocks.mapInArrow(_follows, "word binary, hash long, n long, block long, follows binary")
        .groupBy("hash", "word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("block", "follows")).alias("pieces"))
        .where("n > 0"), "vocabulary")
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = _learn(vocabulary, seed)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each block needs to know of its words, in one row for each block and batch."""
        for batch in batches:
            if not len(batch):
                continue
            words = _Seating(batch)
            words.spell(model)
            random = np.random.default_rng([seed, abs(int(words.hash[0]))])
            chance, own = np.zeros(len(batch)), np.zeros(len(words.n))
            for _ in range(ROUNDS):
                words.draw(model, random)
                chance += words.chance(model) / ROUNDS
                own += (words.n - model.context_discount * words.tables) / ROUNDS
            n = batch.column("n").to_numpy()
            # Higher counts have several records of a pair; one is enough here.
            once = np.ones(len(words.pair), bool)
            once[1:] = (words.pair[1:] != words.pair[:-1]) | (words.piece[1:] != words.piece[:-1])
            pair, size = words.pair[once], np.bincount(words.piece[once], minlength=len(words.piece_word))
            begin = np.cumsum(size) - size
            block = words.block.to_numpy()
            order = np.argsort(block, kind="stable")
            of, size = words.piece_word[order], size[order]
            own = own[pair[_ranges(begin[order], size)]].astype(np.float32)
            number, first = np.unique(block[order], return_index=True)
            first = np.append(first, len(order))
            yield pa.record_batch({
                "block": number, "hash": _binary(words.hash[of], first), "n": _binary(n[of], first),
                "chance": _binary(chance[of].astype(np.float32), first),
                "own": _binary(own, np.concatenate([[0], np.cumsum(size)])[first])})

    judged = vocabulary.mapInArrow(judge, "block long, hash binary, n binary, chance binary, own binary")

    def score(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        table = pa.ipc.open_stream(texts.column("texts")[0].as_buffer()).read_all().combine_chunks()
        block = _Block(pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks))
        n, chance, own = np.zeros(len(block.words), np.int64), np.zeros(len(block.words)), np.zeros(len(block.context))
        for batch in words.to_batches():
            read = lambda name, dtype, batch=batch: _buffer(batch.column(name), dtype)[0]
            at = np.searchsorted(block.words, read("hash", np.uint64))
            n[at], chance[at] = read("n", np.int64), read("chance", np.float32)
            own[_ranges(block.bounds[at], block.bounds[at + 1] - block.bounds[at])] = read("own", np.float32)
        new = np.flatnonzero(n == 0)
        chance[new] = _spelling(block.data, block.starts[new], block.ends[new], model.spelling) * (
            model.pull / (CONCENTRATION + model.tables.sum()))
        word = np.repeat(np.arange(len(block.words)), np.diff(block.bounds))
        shared = (own + model.context_pull[block.context] * chance[word]) / (CONCENTRATION + model.seated[block.context])
        base = np.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1)))
        # Some texts at a time, which takes less memory.
        ends, scores, first = np.cumsum(block.size), [np.zeros(0)], 0
        while first < len(ends):
            begin = ends[first] - block.size[first]
            last = max(first + 1, int(np.searchsorted(ends, begin + 50_000, "right")))
            some = slice(begin, ends[last - 1])
            scores.append(_seated_text(block.words[block.word[some]], block.size[first:last], shared[block.pair[some]]))
            first = last
        text = np.repeat(np.arange(len(ends)), block.size)
        return pa.table([table.column("id"), table.column("learnt"), pa.array(block.size),
                         pa.array(np.bincount(text, n[block.word] > 0, len(ends)).astype(np.int64)),
                         pa.array(np.full(len(ends), tokens)), pa.array(np.bincount(text, base[block.word], len(ends))),
                         pa.array(np.concatenate(scores))],
                        [id_col, "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(
        score, f"`{id_col}` {dict(rows.dtypes)['id']}, learnt boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")
