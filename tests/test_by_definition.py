"""Test queries against pure-Python reference implementations on small tables of edge-case rows."""

import math
from collections import Counter
from itertools import pairwise, product

import pytest

from gradloom.functions.validity import NUM_FEATURES
from gradloom.queries import (
    batching,
    graphs,
    matrices,
    records,
    scoring,
    snapshots,
    updates,
)
from tests import brute_force as brute
from tests.compare import assert_rows_equal

REFERENCE_IMPLEMENTATIONS = {}


def register_reference(query):
    return lambda reference_fn: REFERENCE_IMPLEMENTATIONS.setdefault(
        query, reference_fn
    )


def load_model(data):
    return brute.to_finite_weights(brute.table(data, "model_weights"))


def load_snapshots(data):
    rows_by_step = brute.group_rows(
        brute.table(data, "model_snapshots"), lambda row: row["step"]
    )
    return {
        step: brute.to_finite_weights(rows_by_step[step])
        for step in sorted(rows_by_step)
    }


def iter_worker_batches(data):
    for worker, rows in brute.group_by_worker(brute.examples(data)).items():
        for step, batch in enumerate(brute.chunks(rows, 100), 1):
            yield worker, step, batch


def entries(rows, value_col="feat_value"):
    return [entry for row in rows for entry in zip(row["feat_index"], row[value_col])]


def sign(number):
    return (number > 0) - (number < 0)


@register_reference(records.split_holdout)
def splits(data):
    for row in brute.table(data, "examples"):
        if row["shard"] in range(22):
            yield row["example_id"], row["shard"], "train", row["shard"] // 5
        else:
            yield row["example_id"], row["shard"], (
                "test" if row["shard"] == 23 else "unused"
            ), None


@register_reference(batching.worker_load)
def loads(data):
    rows_by_worker = brute.group_by_worker(brute.examples(data))
    for worker, rows in rows_by_worker.items():
        shards = {row["shard"] for row in rows}
        passes = max(map(len, rows_by_worker.values())) / len(rows)
        yield worker, len(shards), len(rows), len(entries(rows)), len(
            dict(entries(rows))
        ), passes


@register_reference(batching.explode_features)
def exploded(data):
    for row in brute.examples(data):
        for pos, entry in list(enumerate(entries([row]))) or [(None, (None, None))]:
            yield row["example_id"], pos, float(row["label"]), *entry


@register_reference(batching.repeat_epochs)
def epochs(data):
    rows_by_worker = brute.group_by_worker(brute.examples(data))
    for (worker, rows), seq in product(
        rows_by_worker.items(), range(2 * max(map(len, rows_by_worker.values())))
    ):
        yield worker, seq, seq // len(rows), rows[seq % len(rows)]["example_id"]


@register_reference(batching.batch_active_features)
def active_features(data):
    for worker, step, batch in iter_worker_batches(data):
        for feature, occurrences in Counter(
            feature for feature, _ in entries(batch)
        ).items():
            yield worker, step, feature, occurrences, sum(
                feature in row["feat_index"] for row in batch
            )


@register_reference(scoring.dense_model_export)
def dense_blocks(data):
    model = load_model(data)
    for block, features in enumerate(brute.chunks(range(NUM_FEATURES), 100_000)):
        weights = [
            weight
            for feature, weight in model.items()
            if feature in features and weight
        ]
        yield block, len(features), len(weights), math.fsum(weights), math.fsum(
            weight**2 for weight in weights
        )


@register_reference(scoring.gather_weights)
def gathered(data):
    model = load_model(data)
    for row in brute.examples(data):
        features = row["feat_index"]
        yield row["example_id"], [model.get(i, 0.0) for i in features], sum(
            i not in model for i in features
        )


@register_reference(scoring.error_count_by_shard)
def shard_errors(data):
    model = load_model(data)
    for shard, rows in brute.group_rows(
        brute.examples(data), lambda row: row["shard"]
    ).items():
        outcomes = Counter(
            (row["label"], sign(brute.margin(model, row))) for row in rows
        )
        error_counts = (
            outcomes[-1, 1],
            outcomes[1, -1],
            outcomes[1, 0] + outcomes[-1, 0],
        )
        yield shard, len(rows), *error_counts, sum(error_counts), sum(
            error_counts
        ) / len(rows)


@register_reference(scoring.holdout_calibration)
def calibration(data):
    model = load_model(data)
    holdout = brute.holdout(brute.examples(data))
    probabilities = [
        math.exp(-brute.softplus(-brute.margin(model, row))) for row in holdout
    ]
    scored = [
        (min(9, int(10 * p)), p, row["label"] == 1)
        for p, row in zip(probabilities, holdout)
    ]
    for bucket, group in brute.group_rows(scored, lambda item: item[0]).items():
        errors = sum(
            (row_bucket >= bucket) != is_positive
            for row_bucket, _, is_positive in scored
        )
        yield bucket, len(group), sum(item[2] for item in group), brute.mean(
            item[1] for item in group
        ), errors


@register_reference(scoring.holdout_unseen_features)
def unseen(data):
    model = load_model(data)
    holdout = brute.holdout(brute.examples(data))
    for n_unseen, rows in brute.group_rows(
        holdout, lambda row: len(set(row["feat_index"]) - set(model))
    ).items():
        yield n_unseen, len(rows), brute.errors(model, rows), sum(
            brute.margin(model, row) == 0 for row in rows
        )


@register_reference(updates.pooled_batch_gradients)
def pooled_gradients(data):
    model = load_model(data)
    for worker, step, batch in iter_worker_batches(data):
        label = batch[0]["label"]
        margin = sum(brute.margin(model, row) for row in batch)
        gradient_scale = -0.1 * label * math.exp(-brute.softplus(label * margin))
        for feature, group in brute.group_rows(
            entries(batch), lambda entry: entry[0]
        ).items():
            yield worker, step, feature, margin, gradient_scale * sum(
                value for _, value in group
            )


@register_reference(updates.merge_gradient_pushes)
def merged(data):
    deltas = [
        (*entry, push["worker"])
        for push in brute.pushes(data)
        for entry in entries([push], "delta")
    ]
    for feature, group in brute.group_rows(deltas, lambda item: item[0]).items():
        yield feature, sum(item[1] for item in group), len(group), len(
            {item[2] for item in group}
        )


@register_reference(updates.global_iterations)
def iterations(data):
    update_counts, next_eval_step = Counter(), 2000
    for push in brute.pushes(data):
        update_counts[push["worker"]] += push["n_updates"]
        yield push["push_id"], push["worker"], update_counts.total(), update_counts[
            push["worker"]
        ], update_counts.total() >= next_eval_step
        while next_eval_step <= update_counts.total():
            next_eval_step += 2000


@register_reference(updates.checkpoint_weights_from_pushes)
def checkpoints(data):
    weights, updated_weights, total_updates = Counter(), {}, 0
    for push in brute.pushes(data):
        for feature, delta in entries([push], "delta"):
            weights[feature] -= delta
            updated_weights[total_updates - total_updates % 2000 + 2000, feature] = (
                weights[feature]
            )
        total_updates += push["n_updates"]
    return [
        (*key, weight)
        for key, weight in updated_weights.items()
        if key[0] <= total_updates
    ]


@register_reference(updates.push_staleness_report)
def staleness(data):
    pushes = brute.pushes(data)
    for worker, indices in brute.group_rows(
        range(len(pushes)), lambda index: pushes[index]["worker"]
    ).items():
        missed_updates, n_writes, n_conflicts = [], 0, 0
        for prev_index, index in pairwise([-1, *indices]):
            missed_pushes, written_features = pushes[prev_index + 1 : index], set(
                pushes[index]["feat_index"]
            )
            missed_updates.append(sum(push["n_updates"] for push in missed_pushes))
            n_writes += len(written_features)
            n_conflicts += len(
                written_features & dict(entries(missed_pushes, "delta")).keys()
            )
        yield worker, len(indices), brute.mean(missed_updates), max(
            missed_updates
        ), n_writes, n_conflicts


@register_reference(snapshots.freeze_model_snapshot)
def frozen(data):
    step = max(load_snapshots(data)) + 2000
    deltas = entries(brute.pushes(data), "delta")
    for feature, weight in load_model(data).items():
        yield feature, step, weight, weight - sum(
            delta for delta_feature, delta in deltas if delta_feature == feature
        )


@register_reference(snapshots.windowed_error_curve)
def windowed(data):
    holdout = brute.holdout(brute.examples(data))
    for eval_no, (step, model) in enumerate(load_snapshots(data).items()):
        errors = brute.errors(
            model, brute.sample_cyclic(holdout, 10_000 * eval_no, 10_000)
        )
        yield step, eval_no, 10_000, errors, errors / 10_000


@register_reference(snapshots.snapshot_drift)
def drift(data):
    holdout = brute.holdout(brute.examples(data))
    for (prev_step, prev_model), (step, model) in pairwise(
        load_snapshots(data).items()
    ):
        abs_deltas = [
            abs(model.get(feature, 0.0) - prev_model.get(feature, 0.0))
            for feature in prev_model | model
        ]
        n_flipped = sum(
            sign(brute.margin(prev_model, row)) != sign(brute.margin(model, row))
            for row in holdout
        )
        yield step, prev_step, sum(map(bool, abs_deltas)), math.hypot(*abs_deltas), max(
            abs_deltas, default=0.0
        ), n_flipped


@register_reference(snapshots.snapshot_auc_and_loss)
def areas(data):
    holdout = brute.holdout(brute.examples(data))
    for step, model in load_snapshots(data).items():
        pos_margins, neg_margins = (
            [brute.margin(model, row) for row in holdout if row["label"] == y]
            for y in (1, -1)
        )
        pair_scores = (
            1.0 if a > b else 0.5 if a == b else 0.0
            for a, b in product(pos_margins, neg_margins)
        )
        yield step, len(pos_margins), len(neg_margins), brute.mean(
            pair_scores
        ), brute.loss(model, holdout)


def sound_tiles(data):
    return {
        (tile["bi"], tile["bj"]): tile
        for tile in brute.table(data, "matrix_tiles")
        if min(tile["bi"], tile["bj"]) >= 0
        and {tile["n_rows"], tile["n_cols"]} <= set(range(1, 33))
        and len(tile["cells"] or []) == tile["n_rows"] * tile["n_cols"]
        and all(cell is not None and math.isfinite(cell) for cell in tile["cells"])
    }


@register_reference(matrices.pair_tiles)
def pairs(data):
    valid_tiles = sound_tiles(data)
    for bi, bj in {
        (tile["bi"], tile["bj"]) for tile in brute.table(data, "matrix_tiles")
    }:
        tile, partner = valid_tiles.get((bi, bj)), valid_tiles.get((bj, bi))
        if (
            tile
            and partner
            and (tile["n_rows"], tile["n_cols"])
            == (partner["n_cols"], partner["n_rows"])
        ):
            yield bi, bj, "paired", tile["cells"], partner["cells"]
        else:
            yield bi, bj, (
                "unsound" if not tile else "shape_mismatch" if partner else "no_partner"
            ), None, None


@register_reference(matrices.tiles_to_cells)
def cells(data):
    for (bi, bj), tile in sound_tiles(data).items():
        for (row, column), cell in zip(
            product(range(tile["n_rows"]), range(tile["n_cols"])), tile["cells"]
        ):
            yield 32 * bi + row, 32 * bj + column, cell


def graph(data):
    """Return a mapping of vertex ID to (name, role, is_missing), and the edges as tuples."""
    edges = [tuple(edge.values()) for edge in brute.table(data, "graph_edges")]
    users = {
        endpoint: ("John Doe", "Missing", True)
        for edge in edges
        for endpoint in edge[:2]
    }
    for vertex, rows in brute.group_rows(
        brute.table(data, "graph_vertices"), lambda row: row["vertex_id"]
    ).items():
        candidates = [(row["user_name"], row["user_role"]) for row in rows]
        min_user = min(
            candidates,
            key=lambda user: [
                () if text is None else (text.encode(),) for text in user
            ],
        )
        users[vertex] = *min_user, False
    return users, edges


@register_reference(graphs.build_graph)
def vertices(data):
    return [(vertex, *user) for vertex, user in graph(data)[0].items()]


@register_reference(graphs.role_relation_counts)
def roles(data):
    users, edges = graph(data)
    for key, group in brute.group_rows(
        edges, lambda edge: (users[edge[0]][1], edge[2], users[edge[1]][1])
    ).items():
        yield *key, len(group), len({edge[0] for edge in group}), len(
            {edge[1] for edge in group}
        )


@register_reference(graphs.vertex_degrees)
def degrees(data):
    users, edges = graph(data)
    for vertex in users:
        targets = [b for a, b, _ in edges if a == vertex]
        sources = [a for a, b, _ in edges if b == vertex]
        neighbours = {*targets, *sources} - {vertex}
        yield vertex, len(targets), len(sources), len(neighbours), sum(
            users[neighbour][2] for neighbour in neighbours
        )


@register_reference(graphs.adjacency_square_trace)
def returned(data):
    for relation, relation_edges in brute.group_rows(
        graph(data)[1], lambda edge: edge[2]
    ).items():
        adjacency = Counter(edge[:2] for edge in relation_edges)
        trace = sum(count * adjacency[b, a] for (a, b), count in adjacency.items())
        yield relation, len(relation_edges), trace, sum(
            a < b and (b, a) in adjacency for a, b in adjacency
        )


@register_reference(graphs.relation_components_job)
def components(data):
    users, edges = graph(data)
    for relation, relation_edges in brute.group_rows(
        edges, lambda edge: edge[2]
    ).items():
        component_by_vertex = {}
        for a, b, _ in relation_edges:
            merged_component = component_by_vertex.get(
                a, {a}
            ) | component_by_vertex.get(b, {b})
            component_by_vertex |= dict.fromkeys(merged_component, merged_component)
        for vertex, members in component_by_vertex.items():
            yield relation, vertex, min(members), len(members), sum(
                users[member][2] for member in members
            )


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(spark, awkward_dir, query):
    expected = list(REFERENCE_IMPLEMENTATIONS[query](awkward_dir))
    assert expected
    assert_rows_equal(query(spark, awkward_dir), expected)
