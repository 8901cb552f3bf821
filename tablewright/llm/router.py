"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, "Neural LSH").

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small
neural network is then trained to predict the partitions of a vector's neighbours, which generalizes
the partitioning to any vector.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_BATCH_ROWS = 256
_SMOOTHING_STEPS = 4
_SWAP_PASSES = 12

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_BATCH_ROWS = 512
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that maps vectors to partition logits."""

    center: np.ndarray
    scale: float
    layers: tuple[np.ndarray, ...]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalized log-probability of each partition for each vector."""
        return _forward(self.layers, (vectors - self.center) / self.scale)[1]


def fit_router(
    sample: np.ndarray, num_partitions: int, degree: int, seed: int
) -> Router:
    """Partition the sample's ``degree``-nearest-neighbour graph and train a router on it."""
    rng = np.random.default_rng(seed)
    center = np.median(sample, axis=0)
    scale = float(np.median(np.abs(sample - center).mean(axis=1))) or 1.0
    # Clip outliers so that they do not dominate the gradients.
    points = np.clip((sample - center) / scale, -100, 100).astype(np.float32)
    graph = neighbour_graph(points, min(degree + 1, len(points)))
    labels = partition_graph(points, graph, num_partitions)
    return Router(center, scale, _train(points, labels[graph], num_partitions, rng))


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, including itself."""
    half_sq_norms = (points**2).sum(axis=1) / 2
    batches = np.array_split(points, -(-len(points) // _GRAPH_BATCH_ROWS))
    nearest = (
        np.argpartition(half_sq_norms - batch @ points.T, degree - 1, axis=1)
        for batch in batches
    )
    return np.vstack([order[:, :degree].copy() for order in nearest])


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point to one of ``num_partitions`` balanced partitions by recursive bisection."""
    if num_partitions == 1 or not len(points):
        return np.zeros(len(points), np.int64)
    left_partitions = num_partitions // 2
    is_left = _bisect(points, graph, len(points) * left_partitions // num_partitions)
    labels = np.empty(len(points), np.int64)
    halves = (is_left, 0, left_partitions), (
        ~is_left,
        left_partitions,
        num_partitions - left_partitions,
    )
    for mask, label_offset, count in halves:
        # Edges that leave this half become self-loops, so they cannot affect later cuts.
        local_idx = np.cumsum(mask) - 1
        subgraph = np.where(
            mask[graph[mask]], local_idx[graph[mask]], local_idx[mask, None]
        )
        labels[mask] = label_offset + partition_graph(points[mask], subgraph, count)
    return labels


def _bisect(points: np.ndarray, graph: np.ndarray, size: int) -> np.ndarray:
    """Select ``size`` points with few edges to the rest, using a spectral cut refined by swaps."""
    nodes = np.repeat(np.arange(len(points)), graph.shape[1])
    src, dst = np.append(nodes, graph), np.append(graph, nodes)
    src, dst = src[src != dst], dst[src != dst]

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(src, values[dst], len(points))

    # Smooth the first principal component over neighbours so that it follows the graph structure.
    centered = points - points.mean(axis=0)
    projection = centered @ np.linalg.eigh(centered.T @ centered)[1][:, -1]
    degrees = np.bincount(src, minlength=len(points))
    for _ in range(_SMOOTHING_STEPS):
        projection = (projection + sum_neighbours(projection)) / (1 + degrees)
    side = np.full(len(points), -1.0)
    side[np.argsort(projection, kind="stable")[:size]] = 1

    # Swap pairs of points that have more edges across the cut than within their sides. Each pass
    # applies only the best half of these swaps, because swaps of neighbours can cancel out.
    for _ in range(_SWAP_PASSES):
        gain = -side * sum_neighbours(side)
        order = np.argsort(-gain, kind="stable")
        num_pairs = min(size, len(points) - size)
        pairs = np.stack(
            [order[side[order] > 0][:num_pairs], order[side[order] < 0][:num_pairs]]
        )
        side[pairs[:, : (np.count_nonzero(gain[pairs].sum(axis=0) > 0) + 1) // 2]] *= -1
    return side > 0


def _forward(
    params: tuple[np.ndarray, ...], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Train the network with Adam to predict the fraction of a point's neighbours per partition."""
    targets = np.zeros((len(points), num_partitions), np.float32)
    np.add.at(
        targets,
        (np.arange(len(points))[:, None], neighbour_labels),
        1 / neighbour_labels.shape[1],
    )
    dim = points.shape[1]
    shapes = (
        (dim, _HIDDEN_UNITS),
        _HIDDEN_UNITS,
        (_HIDDEN_UNITS, num_partitions),
        num_partitions,
    )
    params = tuple(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )

    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        hidden, logits = _forward(params, points[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        d_hidden = d_logits @ params[2].T * (hidden > 0)
        grads = (
            points[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )
        step_size = (
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * (1 - 0.99**step) ** 0.5
        )
        for param, grad, m, v in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return params
