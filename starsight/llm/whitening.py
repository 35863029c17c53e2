"""Whitening embeddings: their leading principal components, found by the Jacobi-Davidson method."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.storage import read_table, stored
from starsight.llm.top_matches import whole_components

# Candidate components that are improved together, beyond those asked for.
SPARE = 12
# Steps of the inner solver between two looks at the outer residuals, and columns at which the search starts afresh.
INNER, WIDEST = 3, 128
# Residuals at this share of the largest eigenvalue are as small as double precision allows.
PRECISE = 1e-13
# Rounds after which the search gives up.
ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def corrections(multiply: Product, values: np.ndarray, found: np.ndarray, near: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Directions that improve the approximate eigenvectors ``near`` (columns), by ``steps`` steps of MINRES.

    For each column u with value v and residual r, solves (I - QQ')(A - vI)(I - QQ')t = -r, where Q holds the
    ``found`` eigenvectors and u. All columns take their steps together, so that one
    pass over the data serves them all.
    """

    def project(x: np.ndarray) -> np.ndarray:
        x = x - found @ (found.T @ x)
        return x - near * (near * x).sum(axis=0)

    def apply(x: np.ndarray) -> np.ndarray:
        x = project(x)
        return project(multiply(x) - x * values)

    solution = np.zeros_like(near)
    left = project(-residuals)
    directions: list[tuple[np.ndarray, np.ndarray]] = []
    direction, image = left, apply(left)
    for step in range(steps):
        # Keep the images orthogonal to the last two: the residual then falls at every step.
        for _ in range(2):
            for before, its_image in directions[-2:]:
                share = (image * its_image).sum(axis=0)
                direction, image = direction - before * share, image - its_image * share
        size = np.linalg.norm(image, axis=0)
        size[size == 0] = np.inf
        direction, image = direction / size, image / size
        directions.append((direction, image))
        share = (left * image).sum(axis=0)
        solution, left = solution + direction * share, left - image * share
        if step < steps - 1:
            direction, image = image, apply(image)
    return project(solution)


def leading_eigenvectors(multiply: Product, start: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``multiply`` gives the matrix times a few columns; nothing else is known of it. ``start`` holds
    the first columns to search in.

    Jacobi-Davidson: the Rayleigh-Ritz method takes the best approximations from a
    search space; those whose residual is at double precision are locked, and the space grows by
    corrections for the next ones.
    """
    dims = len(start)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    space, images = np.zeros((dims, 0)), np.zeros((dims, 0))
    new = start
    for _ in range(ROUNDS):
        # Twice is enough to be orthogonal to the last bit.
        for _ in range(2):
            held = np.hstack([locked, space])
            new = new - held @ (held.T @ new)
            left, sizes, _ = np.linalg.svd(new, full_matrices=False)
            new = left[:, sizes > 1e-10 * max(sizes.max(initial=0), 1e-300)][:, : dims - held.shape[1]]
        if new.shape[1]:
            space, images = np.hstack([space, new]), np.hstack([images, multiply(new)])
        inner = space.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        largest = max(ritz.max(initial=0), values.max(initial=0))
        off = images - space * ritz
        off -= locked @ (locked.T @ off)
        precise = np.linalg.norm(off, axis=0) <= PRECISE * largest
        done = min(int(np.argmin(np.append(precise, False))), wanted - len(values))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        space, images, ritz, off = space[:, done:], images[:, done:], ritz[done:], off[:, done:]
        if len(values) == wanted:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        active = slice(0, wanted - len(values) + SPARE)
        if space.shape[1] > WIDEST:
            space, images = space[:, : WIDEST // 2], images[:, : WIDEST // 2]
        new = corrections(multiply, ritz[active], locked, space[:, active], off[:, active], INNER)
    raise ArithmeticError(f"no convergence in {ROUNDS} rounds")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), dims)


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """``vectors`` (``components``) as one packed matrix per batch, stored: the search reads them many times."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_matrix(batch.column(0), dims).tobytes()], pa.binary())], names=["block"])

    return stored(vectors.select("components").mapInArrow(pack, "block binary"), "blocks")


def _summed(blocks: DataFrame, compute: Callable[[np.ndarray], np.ndarray], dims: int, kind: str = "double") -> np.ndarray:
    """The sum over all ``blocks`` of what ``compute`` makes of each: numbers whose count doesn't depend on the data's size."""
    whole = kind == "long"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                new = compute(np.frombuffer(block.as_py(), np.int64).reshape(-1, dims)).ravel().astype(np.int64 if whole else np.longdouble)
                total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64 if whole else float))], names=["place", "value"])

    rows = blocks.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vectors`` (``vec_id``, ``components array<long>`` without NULLs) on their leading principal components, scaled to unit variance.

    Means and covariances are those of the different vectors, each counted once. Components are the
    covariance's unit eigenvectors by falling eigenvalue; a component without variance is left out, so equal
    vectors alone give no rows. Vectors of another length than most are left out too.

    Returns a row per vector and component: ``component`` from 1; ``n``, how many different vectors there
    are; ``deviation``, n squared times the vector's squared distance from the mean, exactly (NULL beyond 64 bits); ``whitened``;
    ``explained``, the component's share of all variance; ``identity_error``, how far the covariance of
    the whitened values is from the identity at most.

    The covariance is never built: each step of the search multiplies it with a few columns, as one
    pass over the centred vectors.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("components").alias("dims")).count().where("dims > 0").orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], SCHEMA)
    dims = lengths["dims"]
    vectors = vectors.where(F.size("components") == dims)
    blocks = _blocks(vectors.select("components").distinct(), dims)
    n, *sums = _summed(blocks, lambda x: np.append(len(x), x.sum(axis=0)), dims, "long").tolist()
    mean = np.array(sums) / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        return _summed(blocks, lambda x: (x - mean).T @ ((x - mean) @ columns), dims).reshape(columns.shape) / n

    variance = float(_summed(blocks, lambda x: np.square(x - mean).sum(), dims)[0]) / n
    wanted = min(components, dims)
    start = np.random.default_rng(1).normal(size=(dims, min(dims, wanted + SPARE)))
    values, axes = leading_eigenvectors(multiply, start, wanted)
    some = values > 1e-12 * max(variance, 1e-300)
    if not some.any():
        return spark.createDataFrame([], SCHEMA)
    values, scaled = values[some], axes[:, some] / np.sqrt(values[some])
    count = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return np.vstack([y.T @ y, y.sum(axis=0)])

    *products, means = _summed(blocks, moments, dims).reshape(count + 1, count) / n
    error = float(np.abs(np.array(products) - np.outer(means, means) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dims)
            away = x * n - np.array(sums)
            far = np.square(x * float(n) - np.array(sums, float)).sum(axis=1) > 2.0**63 * (1 - 1e-9)
            row = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    pa.array(np.square(away).sum(axis=1)[row], mask=far[row]),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, len(x))),
                    pa.array(np.full(len(row), error)),
                ],
                names=[c.split()[0] for c in SCHEMA.split(", ")],
            )

    return vectors.select("vec_id", "components").mapInArrow(project, SCHEMA)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` in ``folder``, in steps of 1/256, on their four leading components with unit variance."""
    return whitened(stored(whole_components(read_table(spark, folder, "embeddings")), "components"))
