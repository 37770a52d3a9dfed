"""Compact regression-tree ensembles for the per-series models.

Each model is fitted inside one Spark task on one series (a few hundred to a
few thousand daily rows), so the learner works on NumPy arrays.  Trees are
grown level by level, many at once, on features numbered by their distinct
values; the best split of each node is read off cumulative sums.

* Random forest: bootstrap samples, every feature considered at each split,
  leaves hold the mean target; unlimited depth by default.
* Boosted trees: squared error, shrinkage, row and per-tree column sampling,
  L1/L2 leaf regularisation, minimum split gain and minimum child weight.

A fitted ensemble is a dictionary of flat arrays (no pickles), so it can be
stored in a table column and shipped to any task.
"""

from __future__ import annotations

import numpy as np

RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

# Default parameters of the two families.
FOREST_DEFAULTS = {"n_estimators": 100, "max_depth": None, "min_samples_split": 2}
BOOSTED_DEFAULTS = {"n_estimators": 200, "max_depth": 4, "min_child_weight": 5,
                    "subsample": 0.8, "colsample_bytree": 0.8, "learning_rate": 0.3,
                    "gamma": 0.0, "reg_alpha": 0.0, "reg_lambda": 1.0}

# Search spaces for tuning: (kind, low, high), bounds inclusive, linear scale.
FOREST_SPACE = {"n_estimators": ("int", 50, 200), "max_depth": ("int", 5, 15),
                "min_samples_split": ("int", 2, 5)}
BOOSTED_SPACE = {"n_estimators": ("int", 50, 300), "max_depth": ("int", 3, 10),
                 "learning_rate": ("float", 0.005, 0.3), "subsample": ("float", 0.5, 1.0),
                 "colsample_bytree": ("float", 0.5, 1.0), "gamma": ("float", 0.0, 0.5),
                 "min_child_weight": ("int", 1, 10), "reg_alpha": ("float", 0.0, 0.1),
                 "reg_lambda": ("float", 0.0, 2.0)}
DEFAULTS = {RANDOM_FOREST: FOREST_DEFAULTS, BOOSTED_TREES: BOOSTED_DEFAULTS}
# What each learner uses for a parameter nobody set.
LEARNER_DEFAULTS = {
    RANDOM_FOREST: {"n_estimators": 100, "max_depth": None, "min_samples_split": 2},
    BOOSTED_TREES: {"n_estimators": 100, "max_depth": 6, "min_child_weight": 1,
                    "subsample": 1.0, "colsample_bytree": 1.0, "learning_rate": 0.3,
                    "gamma": 0.0, "reg_alpha": 0.0, "reg_lambda": 1.0},
}
SPACES = {RANDOM_FOREST: FOREST_SPACE, BOOSTED_TREES: BOOSTED_SPACE}


def resolve_params(family: str, params: dict | None) -> dict:
    """The family defaults, or tuned parameters that replace them entirely.

    Parameters a tuned set leaves out take the learner's own defaults, not the
    family defaults, and names that do not apply are rejected.
    """
    if family not in DEFAULTS:
        raise ValueError(f"unknown model family {family!r}")
    if not params:
        return dict(DEFAULTS[family])
    unknown = set(params) - set(LEARNER_DEFAULTS[family])
    if unknown:
        raise ValueError(f"parameters {sorted(unknown)} do not apply to {family}")
    out = dict(LEARNER_DEFAULTS[family])
    out.update(params)
    return out


# --- binning -----------------------------------------------------------------

def make_cuts(X: np.ndarray) -> list[np.ndarray]:
    """Per feature, split thresholds: the midpoints of all neighbouring distinct values."""
    cuts = []
    for j in range(X.shape[1]):
        values = np.unique(X[:, j][np.isfinite(X[:, j])])
        cuts.append((values[:-1] + values[1:]) / 2.0)
    return cuts


def bin_features(X: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Bin index of every value: the number of cuts strictly below it."""
    out = np.empty(X.shape, dtype=np.int64)
    for j, c in enumerate(cuts):
        out[:, j] = np.searchsorted(c, X[:, j], side="left")
    return out


# --- growing -------------------------------------------------------------------

#: An entry holds a row's number below this bit and its value of one feature above.
ROW_BITS = 32
ROW_MASK = (1 << ROW_BITS) - 1


class Binned:
    """A feature matrix by distinct values, with its rows in the order of every feature.

    ``more`` are rows that are told apart by the same cuts, but not learned from.
    """

    def __init__(self, X: np.ndarray, more: np.ndarray | None = None):
        cuts = make_cuts(X)
        self.bins = bin_features(X if more is None else np.concatenate([X, more]), cuts)
        self.thresholds = np.zeros((X.shape[1], max(map(len, cuts), default=0) + 1))
        for own, table in zip(cuts, self.thresholds):
            table[:len(own)] = own
        self.entries = np.sort((self.bins[:len(X)].T << ROW_BITS) + np.arange(len(X)), axis=1)


class Grove:
    """Trees that grow together, each on its own data (which several may share).

    The rows of all trees lie one after another.  ``entries`` has a line per
    feature: the rows of each tree in the order of their values.
    """

    def __init__(self, data: list[Binned]):
        sizes, learned = [len(one.bins) for one in data], [one.entries.shape[1] for one in data]
        starts, trees = np.cumsum([0, *sizes[:-1]]), np.arange(len(data))
        self.home = np.repeat(trees, sizes)
        self.tree = np.repeat(trees, learned)
        self.entries = np.concatenate([one.entries for one in data], axis=1) + np.repeat(starts, learned)
        self.bins = np.concatenate([one.bins for one in data]).ravel()
        self.thresholds = np.concatenate([one.thresholds.ravel() for one in data])
        self.widths = np.array([one.thresholds.shape[1] for one in data])
        self.tables = np.cumsum([0, *(one.thresholds.size for one in data[:-1])])
        self.weight_bits = int(max(sizes)).bit_length()

    def chosen(self, feature_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of each tree's chosen features, and these features, a line for each choice.

        A tree with fewer features than others has its first one again.
        """
        T, F = feature_mask.shape
        if feature_mask.all():
            return self.entries, np.repeat(np.arange(F)[:, None], T, axis=1)
        counts = feature_mask.sum(axis=1)
        features = np.argsort(~feature_mask, axis=1, kind="stable")[:, :counts.max()]
        features = np.where(np.arange(counts.max()) < counts[:, None], features, features[:, :1]).T
        size = self.entries.shape[1]
        return self.entries.ravel().take((features * size).take(self.tree, axis=1) + np.arange(size)), features


def _shrunk(G, alpha):
    return G if np.ndim(alpha) == 0 and alpha == 0 else np.maximum(np.abs(G) - alpha, 0.0)


def _score(G, H, lam, alpha):
    kept = _shrunk(G, alpha)
    return kept * kept / (H if np.ndim(lam) == 0 and lam == 0 else H + lam)


def _leaf(G, H, lam, alpha):
    return np.sign(G) * np.maximum(np.abs(G) - alpha, 0.0) / np.maximum(H + lam, 1e-300)


def _take(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at ``places``, all of which exist; without a check of each it takes a third of the time."""
    return values.take(places, mode="wrap")


def _of(limit, trees):
    """Each tree's limit; one number if all share it."""
    return limit if np.ndim(limit) == 0 else limit.take(trees)


def grow(grove: Grove, G: np.ndarray, H: np.ndarray, unit, feature_mask: np.ndarray, places: bool = True,
         max_depth=np.inf, min_split=0.0, min_child=1.0, lam=0.0, alpha=0.0, gamma=0.0):
    """Grow all trees of a grove at once, level by level.

    ``G`` and ``H`` hold whole numbers, one per row of the grove: target sums
    in ``unit``s and weights (for a forest: bootstrap count times target, and
    bootstrap count; for boosting: negative gradient and hessian).  The unit
    and every limit is one number or one per tree.  The entries of a feature
    lie sorted by node and value; those that go left, then those that go right,
    keep that order from level to level, so values are sorted only once.  A
    node has the same rows in every feature's line, so whatever belongs to a
    node or a place in it is worked out once for all features.  Both sums
    run in one exact 64-bit integer, so a tree is the same whatever trees grow
    beside it.  Returns flat node arrays with tree ``t`` rooted at node ``t``,
    the split gain per tree and feature, and the leaf of every row (without
    ``places`` only that of rows with a weight).
    """
    T, F = feature_mask.shape
    bits = grove.weight_bits
    both = (G.astype(np.int64) << bits) + H.astype(np.int64)
    gains, place, weighs, alike = np.zeros(T * F), grove.home.copy(), H > 0, H.max(initial=0) <= 1
    # Sums stay in units, which are powers of two: scaling them changes no digit.
    owner, Gn, Hn = np.arange(T), np.bincount(grove.home, G, T), np.bincount(grove.home, H, T)
    alpha = alpha / unit if np.any(alpha) else 0.0
    row = np.arange(len(H)) if places else np.flatnonzero(weighs)
    home = _take(grove.home, row)

    def ready(depth: int) -> np.ndarray:
        """The number of rows in each node that may be split further, else 0; one with a single row can't."""
        sizes = np.bincount(home, _take(weighs, row) if places else None, len(owner)).astype(int)
        return sizes * ((Hn >= _of(min_split, owner)) & (Hn >= 2 * _of(min_child, owner)) & (depth < _of(max_depth, owner)) & (sizes > 1))

    entries, features = grove.chosen(feature_mask)
    sizes = ready(0)
    live = weighs & _take(sizes > 0, grove.home)
    entries = _take(entries, np.flatnonzero(_take(live, entries & ROW_MASK))).reshape(len(features), -1)
    levels, size = [], 0
    while True:
        K = len(owner)
        unit_n, lam_n, alpha_n = _of(unit, owner), _of(lam, owner), _of(alpha, owner)
        level = {"feature": np.full(K, -1), "threshold": np.zeros(K), "left": np.full(K, -1), "right": np.full(K, -1),
                 "value": _leaf(Gn, Hn, lam_n, alpha_n) * unit_n, "weight": Hn, "tree": owner}
        levels.append(level)
        if not entries.size:
            break
        nodes = np.flatnonzero(sizes)
        sizes, N = sizes[nodes], entries.shape[1]
        ends = np.cumsum(sizes)
        starts, own = ends - sizes, np.repeat(nodes, sizes)
        rows = entries & ROW_MASK
        GL = np.cumsum(_take(both, rows), axis=1)
        GL -= np.repeat(np.append(0, GL[0, ends[:-1] - 1]), sizes)
        if alike:
            HL = np.arange(1.0, N + 1) - np.repeat(starts, sizes)
        else:
            HL = (GL & ((1 << bits) - 1)).astype(float)
        GL >>= bits
        GL = GL.astype(float)
        GR, HR = _take(Gn, own) - GL, _take(Hn, own) - HL
        # Nothing is right of a node's last row, where no split may follow.
        HR[..., ends - 1] = 1.0
        before = _score(Gn, np.maximum(Hn, 1e-300), lam_n, alpha_n)
        lam_e, alpha_e, least = (_take(limit, own) if np.ndim(limit) else limit for limit in (lam_n, alpha_n, _of(min_child, owner)))
        gain = _score(GL, HL, lam_e, alpha_e)
        gain += _score(GR, HR, lam_e, alpha_e)
        gain -= _take(before, own)
        # A split may follow the last entry of each value, if more values come after it in the node:
        # there the difference is negative, and its sign fills all bits.  Elsewhere the gain becomes 0.
        splits = entries | ROW_MASK
        splits[:, :-1] -= entries[:, 1:]
        splits >>= 63
        splits[:, ends - 1] = 0
        if np.max(least) > 1:
            splits &= -((HL >= least) & (HR >= least)).astype(np.int64)
        bitwise = gain.view(np.int64)
        bitwise &= splits
        best = np.maximum.reduceat(gain.max(axis=0), starts)
        best[best <= 0] = np.nan
        found = np.flatnonzero(gain == np.repeat(best, sizes))[::-1]
        # The first of equally good splits stays, as it is written last.
        first = np.full(K, -1)
        first[own[found % N]] = found
        parents = np.flatnonzero(first >= 0)
        first, scale = first[parents], (unit_n * unit_n)[parents] if np.ndim(unit_n) else unit_n * unit_n
        gained = gain.ravel()[first] * scale
        worth = 0.5 * gained - _of(gamma, owner[parents]) > 1e-12 * (1 + before[parents] * scale)
        parents, first, gained = parents[worth], first[worth], gained[worth]
        if not len(first):
            break
        S, trees = len(first), owner[parents]
        by, below = features[first // N, trees], entries.ravel()[first] >> ROW_BITS
        level["feature"][parents] = by
        level["threshold"][parents] = grove.thresholds[grove.tables[trees] + by * grove.widths[trees] + below]
        level["left"][parents] = size + K + np.arange(S)
        level["right"][parents] = size + K + S + np.arange(S)
        np.add.at(gains, trees * F + by, gained)
        split = np.full(K, -1)
        split[parents] = np.arange(S)
        home = _take(split, home)
        moved = np.flatnonzero(home >= 0)
        row, home = _take(row, moved), _take(home, moved)
        home += S * (_take(grove.bins, row * F + _take(by, home)) > _take(below, home))
        place[row] = home + (size + K)
        owner = np.concatenate([trees, trees])
        GL, HL = GL.ravel()[first], HL.ravel()[first % N if alike else first]
        Gn, Hn = np.concatenate([GL, Gn[parents] - GL]), np.concatenate([HL, Hn[parents] - HL])
        size, sizes = size + K, ready(len(levels))
        side = np.zeros(len(H), np.int8)
        side[row] = _take((sizes > 0) * np.repeat(np.array([1, 2], np.int8), S), home)
        side = _take(side, rows)
        entries = np.concatenate([_take(entries, np.flatnonzero(side == way)).reshape(len(features), -1) for way in (1, 2)], axis=1)
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]} | {
        "n_trees": T, "depth": len(levels)}, gains.reshape(T, F), place


def _apart(trees: dict, each: int = 1) -> list[dict]:
    """The trees of one grove in parts of ``each``, as if every part had grown alone."""
    part = trees["tree"] // each
    order = np.argsort(part, kind="stable")
    sizes = np.bincount(part)
    ends = np.cumsum(sizes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.repeat(ends - sizes, sizes)
    columns = {name: trees[name][order] for name in ("feature", "threshold", "value", "weight")} | {
        name: np.where(trees[name] >= 0, place[trees[name]], -1)[order] for name in ("left", "right")}
    found = []
    for number, (start, end) in enumerate(zip(ends - sizes, ends)):
        own = {name: column[start:end] for name, column in columns.items()}
        # Levels lie one after another, so the last split leads to the deepest one.
        depth, node = 1, 0
        while own["left"][node:].max(initial=-1) >= 0:
            following = own["left"][node:]
            node, depth = int(following[following >= 0][0]), depth + 1
        found.append(own | {"n_trees": min(each, trees["n_trees"] - number * each), "depth": depth})
    return found


def _below(trees: dict, node: np.ndarray, X: np.ndarray) -> np.ndarray:
    """The node one level further down for every tree and row; leaves stay."""
    by = _take(trees["feature"], node)
    x = _take(X.ravel(), np.maximum(by, 0) + np.arange(len(X)) * X.shape[1])
    below = np.where(x <= _take(trees["threshold"], node), _take(trees["left"], node), _take(trees["right"], node))
    return np.where(by < 0, node, below)


def predict_trees(trees: dict, X: np.ndarray) -> np.ndarray:
    """Leaf values (T, m) of every tree for the rows of ``X``."""
    node = np.repeat(np.arange(int(trees["n_trees"]))[:, None], len(X), axis=1)
    while (trees["feature"][node] >= 0).any():
        node = _below(trees, node, X)
    return trees["value"][node]


# --- families --------------------------------------------------------------------

#: Trees in one part of a forest.
PART_TREES = 16
#: Rows of all trees of a forest that grow at once: enough to share the cost of every step.
ROWS_AT_ONCE = 1 << 17


def _step(values: np.ndarray) -> float:
    """A power of two some 30 bits below the largest value (fewer for very long series): sums of its multiples are exact."""
    bits = min(30, 60 - 2 * len(values).bit_length())
    return 2.0 ** (np.ceil(np.log2(max(np.abs(values).max(initial=0.0), 1e-200))) - bits)


def _depth(params: dict) -> float:
    depth = params.get("max_depth")
    return np.inf if depth is None or np.isnan(depth) else float(int(depth))


def _forest(X: np.ndarray, y: np.ndarray, n_trees: int, max_depth: float, min_split: float, seed: int):
    """Bootstrapped trees in parts of a few, and the split gain per feature."""
    rng, n, data, grove = np.random.default_rng(seed), len(y), Binned(X), None
    step = _step(y)
    units, parts, gains = np.round(y / step), [], np.zeros(X.shape[1])
    at_once = PART_TREES * max(1, ROWS_AT_ONCE // (PART_TREES * max(n, 1)))
    for start in range(0, n_trees, at_once):
        counts = np.array([np.bincount(rng.integers(0, n, n), minlength=n)
                           for _ in range(start, min(start + at_once, n_trees))], float)
        if grove is None or len(grove.widths) != len(counts):
            grove = Grove([data] * len(counts))
        grown, own, _ = grow(grove, (counts * units).ravel(), counts.ravel(), step,
                             np.ones((len(counts), X.shape[1]), bool), False, max_depth, min_split)
        parts += _apart(grown, PART_TREES)
        for first in range(0, len(own), PART_TREES):
            gains += own[first:first + PART_TREES].sum(axis=0)
    return parts, gains


def _boost(data: list[Binned], targets: list[np.ndarray], trials: list[dict], seeds: list[int]):
    """Boost one model per trial, all in lock step: each round grows the next tree of every trial that has one left.

    Every trial has its own data, target and seed, which it may share with
    others.  Returns the rounds (the trials that grew a tree, and the trees),
    the split gain per trial and feature, every trial's mean target, and its
    predictions for the rows of its data that have no target.
    """
    f = data[0].bins.shape[1]
    limits = {name: np.array([float(p[name]) for p in trials]) for name in (
        "n_estimators", "learning_rate", "subsample", "min_child_weight", "reg_lambda", "reg_alpha", "gamma")}
    limits["max_depth"] = np.array([_depth(p) for p in trials])
    columns = [max(1, int(round(float(p["colsample_bytree"]) * f))) for p in trials]
    rngs = [np.random.default_rng(seed) for seed in seeds]
    bases = [float(y.mean()) if len(y) else 0.0 for y in targets]
    steps = np.array([_step(y - base) for y, base in zip(targets, bases)])
    predicted = [np.full(len(own.bins), base) for own, base in zip(data, bases)]
    rounds, gains, on = [], np.zeros((len(trials), f)), np.array([], int)
    for number in range(int(limits["n_estimators"].max())):
        left = np.flatnonzero(limits["n_estimators"] > number)
        if len(left) != len(on):
            if number:
                for trial, own in zip(on, np.split(now, ends[:-1])):
                    predicted[trial] = own
            on, grove = left, Grove([data[trial] for trial in left])
            now, ends = np.concatenate([predicted[trial] for trial in on]), np.cumsum([len(data[trial].bins) for trial in on])
            y = np.concatenate([np.append(targets[trial], np.zeros(len(data[trial].bins) - len(targets[trial]))) for trial in on])
            step, rate = steps[on][grove.home], limits["learning_rate"][on][grove.home]
            own_limits = [values[0] if (values == values[0]).all() else values for values in (
                limits[name][on] for name in ("min_child_weight", "reg_lambda", "reg_alpha", "gamma"))]
        rows, mask = np.zeros(len(now)), np.zeros((len(on), f), bool)
        for k, trial in enumerate(on):
            n, start = len(targets[trial]), ends[k] - len(data[trial].bins)
            rows[start:start + n] = rngs[trial].random(n) < limits["subsample"][trial]
            mask[k, rngs[trial].choice(f, columns[trial], replace=False)] = True
        part, own, leaves = grow(grove, np.round((y - now) / step) * rows, rows, steps[on], mask, True, limits["max_depth"][on], 0.0, *own_limits)
        now += rate * part["value"][leaves]
        gains[on] += own
        rounds.append((on, part))
    for trial, own in zip(on, np.split(now, ends[:-1])):
        predicted[trial] = own
    return rounds, gains, bases, [own[len(y):] for own, y in zip(predicted, targets)]


def fit(family: str, X: np.ndarray, y: np.ndarray, params: dict | None, seed: int) -> dict:
    """Fit one ensemble; returns its arrays, metadata and feature importances."""
    return fit_together(family, [(X, y, params, seed)])[0]


def fit_together(family: str, series: list[tuple]) -> list[dict]:
    """:func:`fit` for several series, each with its ``(X, y, params, seed)``; boosted trees grow in lock step."""
    series = [(np.asarray(X, float), np.asarray(y, float), resolve_params(family, params), seed) for X, y, params, seed in series]
    models = []
    if family == RANDOM_FOREST:
        for X, y, p, seed in series:
            T = int(p["n_estimators"])
            parts, gains = _forest(X, y, T, _depth(p), float(p["min_samples_split"]), seed)
            models.append({"family": family, "trees": parts, "base": 0.0, "rate": 1.0 / T, "combine": "mean", "importance": gains})
    else:
        inputs, targets, trials, seeds = zip(*series)
        rounds, gains, bases, _ = _boost([Binned(X) for X in inputs], targets, trials, seeds)
        models = [{"family": family, "trees": [], "base": base, "rate": float(p["learning_rate"]), "combine": "sum", "importance": own}
                  for base, p, own in zip(bases, trials, gains)]
        for on, part in rounds:
            for trial, tree in zip(on, _apart(part)):
                models[trial]["trees"].append(tree)
    for model in models:
        total = model["importance"].sum()
        model["importance"] = (model["importance"] / total) if total > 0 else model["importance"]
    return models


def predict_together(family: str, series: list[tuple]) -> list[np.ndarray]:
    """What :func:`fit` on each ``(X, y, params, seed, rows)`` would predict for its ``rows``."""
    if family == RANDOM_FOREST:
        return [predict(fit(family, *own), rows) for *own, rows in series]
    inputs, targets, trials, seeds, rows = zip(*series)
    return _boost([Binned(np.asarray(X, float), np.asarray(more, float)) for X, more in zip(inputs, rows)],
                  [np.asarray(y, float) for y in targets], [resolve_params(family, params) for params in trials], seeds)[3]


def predict_trials(family: str, X: np.ndarray, y: np.ndarray, trials: list[dict], seed: int, rows: np.ndarray) -> np.ndarray:
    """What :func:`fit` with each trial's parameters and this seed would predict for ``rows``, one line per trial.

    Boosted trials grow in lock step.  Forest trials differ only in how many
    trees they take and where these stop, so one largest forest serves all:
    each trial reads its first trees, down to its own limits.
    """
    trials = [resolve_params(family, params) for params in trials]
    if family == BOOSTED_TREES:
        count, data = len(trials), Binned(X, rows)
        return np.array(_boost([data] * count, [y] * count, trials, [seed] * count)[3])
    limits = [(int(p["n_estimators"]), _depth(p), float(p["min_samples_split"])) for p in trials]
    trees, depths, splits = zip(*limits)
    totals = np.zeros((len(trials), len(rows)))
    for k, part in enumerate(_forest(X, y, max(trees), max(depths), min(splits), seed)[0]):
        path = [np.repeat(np.arange(part["n_trees"])[:, None], len(rows), axis=1)]
        while (part["feature"][path[-1]] >= 0).any():
            path.append(_below(part, path[-1], rows))
        weights, found = [part["weight"][nodes] for nodes in path[:-1]], {}
        for min_split in set(splits):
            going, reached = True, [path[0]]
            for weight, following in zip(weights, path[1:]):
                going = going & (weight >= min_split)
                reached.append(np.where(going, following, reached[-1]))
            found[min_split] = reached
        for total, (n_trees, depth, min_split) in zip(totals, limits):
            reached = found[min_split][int(min(depth, len(path) - 1))]
            total += part["value"][reached[:max(n_trees - k * PART_TREES, 0)]].sum(axis=0) / n_trees
    return totals


def predict(model: dict, X: np.ndarray) -> np.ndarray:
    """Predictions of a fitted ensemble."""
    X = np.asarray(X, dtype=float)
    out = np.full(X.shape[0], float(model["base"]))
    for trees in model["trees"]:
        out += float(model["rate"]) * predict_trees(trees, X).sum(axis=0)
    return out


def to_arrays(model: dict) -> dict:
    """Flatten a model to columns: all trees concatenated with tree offsets."""
    parts = model["trees"]
    offsets, feature, threshold, left, right, value, n_trees = [], [], [], [], [], [], []
    base = 0
    for t in parts:
        size = len(t["feature"])
        offsets.append(base)
        n_trees.append(int(t["n_trees"]))
        feature.append(t["feature"])
        threshold.append(t["threshold"])
        shift = np.where(t["left"] >= 0, base, 0)
        left.append(t["left"] + shift)
        right.append(t["right"] + np.where(t["right"] >= 0, base, 0))
        value.append(t["value"])
        base += size
    cat = (lambda xs, dt: np.concatenate(xs).astype(dt).tolist() if xs else [])
    return {"family": model["family"], "base_score": float(model["base"]),
            "rate": float(model["rate"]), "depth": max((part["depth"] for part in parts), default=0), "part_offsets": offsets, "part_trees": n_trees,
            "feature": cat(feature, int), "threshold": cat(threshold, float),
            "left": cat(left, int), "right": cat(right, int), "value": cat(value, float),
            "importance": np.asarray(model["importance"], float).tolist()}


def from_arrays(row: dict) -> dict:
    """Rebuild a model from :func:`to_arrays` columns."""
    feature = np.asarray(row["feature"], int)
    threshold = np.asarray(row["threshold"], float)
    left = np.asarray(row["left"], int)
    right = np.asarray(row["right"], int)
    value = np.asarray(row["value"], float)
    parts = []
    offsets = list(row["part_offsets"])
    ends = offsets[1:] + [len(feature)]
    for start, end, n_trees in zip(offsets, ends, row["part_trees"]):
        # Node ids are global; each part's roots sit at its offset.
        sl = slice(start, end)
        parts.append({"feature": feature[sl], "threshold": threshold[sl],
                      "left": np.where(left[sl] >= 0, left[sl] - start, -1),
                      "right": np.where(right[sl] >= 0, right[sl] - start, -1),
                      "value": value[sl], "n_trees": n_trees})
    return {"family": row["family"], "trees": parts, "base": row["base_score"],
            "rate": row["rate"], "importance": row.get("importance")}
