"""Straightforward single-process versions of the evaluation rules, used as test oracles.

They loop over plain Python lists exactly as the rules are worded, with no
bucketing, folding or joins, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

from collections import defaultdict

THRESHOLDS = list(range(50, 100, 5))


def inter_union(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter, union


def iou(a, b):
    inter, union = inter_union(a, b)
    return 0.0 if union == 0 else inter / union


def nms(dets, thr):
    """dets: list of dicts with det_idx, class_id, confidence, box. Returns {det_idx: kept_by}."""
    order = sorted(dets, key=lambda d: (-d["confidence"], d["det_idx"]))
    kept, out = [], {}
    for d in order:
        by = None
        for k in kept:
            if k["class_id"] == d["class_id"] and iou(k["box"], d["box"]) > thr:
                by = k["det_idx"]
                break
        out[d["det_idx"]] = by
        if by is None:
            kept.append(d)
    return out


def match_image(dets, objects, same_class=True, thresholds=THRESHOLDS):
    """dets in walk order; objects: list of dicts ann_idx, class_id, box. Returns per det (ann, iou, tp list)."""
    picks = []
    for d in dets:
        best = None
        for o in objects:
            if same_class and o["class_id"] != d["class_id"]:
                continue
            inter, union = inter_union(o["box"], d["box"])
            v = 0.0 if union == 0 else inter / union
            key = (-v, o["ann_idx"])
            if best is None or key < best[0]:
                best = (key, o, inter, union, v)
        picks.append(best)
    out = []
    for i, (d, p) in enumerate(zip(dets, picks)):
        tps = []
        for t in thresholds:
            if p is None or not (100 * p[2] >= t * p[3]):
                tps.append(False)
                continue
            earlier = any(
                q is not None and q[1]["ann_idx"] == p[1]["ann_idx"] and 100 * q[2] >= t * q[3] for q in picks[:i]
            )
            tps.append(not earlier)
        out.append((None if p is None else p[1]["ann_idx"], None if p is None else p[4], tps, None if p is None else p[1]["class_id"]))
    return out


def evaluate(predictions, truth, classes, conf=0.25, nms_iou=0.7):
    """predictions: list of dicts (raw rows); truth: {image_path: (dataset, split, [objects])};
    classes: {dataset: {class_id: name}}. Returns {(run, ckpt, class): dict}."""
    seen = {}
    for p in predictions:
        seen[(p["run_id"], p["checkpoint"], p["image_path"], p["det_idx"])] = p
    rows = list(seen.values())
    run_sets = defaultdict(set)
    scored = set()
    for p in rows:
        scored.add((p["run_id"], p["checkpoint"]))
        if p["image_path"] in truth:
            ds, sp, _ = truth[p["image_path"]]
            run_sets[p["run_id"]].add((ds, sp))
    support = defaultdict(int)
    for run, sets in run_sets.items():
        for path, (ds, sp, objs) in truth.items():
            if (ds, sp) in sets:
                for o in objs:
                    support[(run, o["class_id"])] += 1
    groups = defaultdict(list)
    for p in rows:
        if p["image_path"] in truth:
            groups[(p["run_id"], p["checkpoint"], p["image_path"])].append(
                dict(det_idx=p["det_idx"], class_id=p["class_id"], confidence=p["confidence"], box=(p["x1"], p["y1"], p["x2"], p["y2"]))
            )
    dets_by_class = defaultdict(list)
    for (run, ckpt, path), dets in groups.items():
        keep = nms(dets, nms_iou)
        walk = [d for d in sorted(dets, key=lambda d: (-d["confidence"], d["det_idx"])) if keep[d["det_idx"]] is None]
        res = match_image(walk, truth[path][2])
        for d, (ann, v, tps, _) in zip(walk, res):
            dets_by_class[(run, ckpt, d["class_id"])].append((d["confidence"], path, d["det_idx"], tps))
    out = {}
    keys = set()
    for run, ckpt in scored:
        for (r, c), n in support.items():
            if r == run and n > 0:
                keys.add((run, ckpt, c))
    counts = {}
    for k, lst in dets_by_class.items():
        cut = [x for x in lst if x[0] > conf]
        counts[k] = (len(cut), sum(1 for x in cut if x[3][0]))
        if counts[k][0] > 0:
            keys.add(k)
    for run, ckpt, c in keys:
        ds = next(iter(run_sets[run]))[0] if run_sets[run] else None
        if ds is None or c not in classes.get(ds, {}):
            continue
        n = support.get((run, c), 0)
        preds, tp = counts.get((run, ckpt, c), (0, 0))
        lst = sorted(dets_by_class.get((run, ckpt, c), []), key=lambda x: (-x[0], x[1], x[2]))
        aps = []
        for ti in range(len(THRESHOLDS)):
            precs, tp_ranks = [], []
            cum = 0
            for r, x in enumerate(lst, start=1):
                cum += x[3][ti]
                precs.append(cum / r)
                if x[3][ti]:
                    tp_ranks.append((r, cum))
            env = precs[:]
            for i in range(len(env) - 2, -1, -1):
                env[i] = max(env[i], env[i + 1])
            ap = 0.0
            for r, k in tp_ranks:
                pts = (100 * k) // n - (100 * (k - 1)) // n + (1 if k == 1 else 0)
                ap += env[r - 1] * pts
            aps.append(ap / 101)
        out[(run, ckpt, c)] = dict(
            class_name=classes[ds][c], support=n, predictions=preds, tp=tp,
            precision=tp / preds if preds else 0.0, recall=tp / n if n else 0.0,
            map50=aps[0], map50_95=sum(aps) / len(aps),
        )
    return out
