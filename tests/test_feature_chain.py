"""The feature-preparation jobs against the same chain computed with pandas and NumPy."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from darna.plans import features as PF
from darna.plans.inputs import CLEAN_SQL
from tests.conftest import data_root
from tests.oracle import duck

FLAGS = ["parking", "ascenseur", "balcon", "piscine", "jardin"]


def _first_int(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return np.nan
    m = re.search(r"[0-9]+", v)
    return float(m.group(0)) if m else np.nan


def _title(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    return v.strip().title()


def _chain(base):
    c = duck(CLEAN_SQL, base)
    c = c[c["prix"].notna()].copy()
    for f in FLAGS:
        c[f] = c[f].fillna(0).astype(int)
    for col in ["type_bien", "ville", "source"]:
        c[col] = c[col].map(_title)
    c["prix_m2"] = np.where(c["surface_m2"] > 0, np.round(c["prix"] / c["surface_m2"], 2), np.nan)
    c["chambres_num"] = c["nb_chambres"].map(_first_int)
    c["etage_num"] = c["etage"].map(_first_int)
    c["salles_bain_num"] = c["nb_salles_bain"].map(_first_int)
    engineered = c.copy()
    kept = c
    for col in ["prix", "surface_m2", "prix_m2"]:
        v = kept[col].dropna().to_numpy()
        q1, q3 = np.percentile(v, 25), np.percentile(v, 75)
        lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        kept = kept[kept[col].isna() | ((kept[col] >= lo) & (kept[col] <= hi))]
    ranged = kept[(kept["prix"] >= 100_000) & (kept["prix"] <= 20_000_000)].copy()
    imputed = ranged.copy()
    for col in ["surface_m2", "prix_m2", "chambres_num", "etage_num", "salles_bain_num"]:
        v = ranged[col].dropna()
        if len(v):
            imputed[col] = ranged[col].fillna(np.median(v.to_numpy()))
    modes = ranged.copy()
    for col in ["type_bien", "ville", "source"]:
        counts = ranged[col].dropna().value_counts()
        if len(counts):
            best = sorted(counts[counts == counts.max()].index)[0]
            modes[col] = ranged[col].fillna(best)
    return engineered, kept, ranged, imputed, modes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def chain(request):
    base = os.path.join(data_root(), request.param)
    return base, _chain(base)


def _by_id(df, cols):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df}


def _close(a, b):
    for x, y in zip(a, b):
        nx = x is None or (isinstance(x, float) and np.isnan(x))
        ny = y is None or (isinstance(y, float) and np.isnan(y))
        if nx or ny:
            if nx != ny:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if abs(float(x) - float(y)) > 1e-9 * max(1.0, abs(float(y))):
                return False
        elif x != y:
            return False
    return True


def _compare(spark_df, pdf, cols):
    got = _by_id([r.asDict() for r in spark_df.collect()], cols)
    want = _by_id(pdf.to_dict("records"), cols)
    assert set(got) == set(want), (len(got), len(want))
    bad = [(k, got[k], want[k]) for k in want if not _close(got[k], want[k])]
    assert not bad, bad[:5]


def test_engineer_features(spark, chain):
    base, (engineered, *_rest) = chain
    cols = ["prix", "surface_m2", "prix_m2", "chambres_num", "etage_num", "salles_bain_num", "type_bien", "ville", "source"]
    _compare(PF.engineer_features_job(spark, base), engineered, cols)


def test_outliers_and_range(spark, chain):
    base, (_, kept, ranged, _, _) = chain
    _compare(PF.remove_iqr_outliers_job(spark, base), kept, [])
    _compare(PF.filter_training_price_job(spark, base), ranged, ["prix"])


def test_imputation(spark, chain):
    base, (_, _, _, imputed, modes) = chain
    _compare(PF.impute_median_job(spark, base), imputed,
             ["surface_m2", "prix_m2", "chambres_num", "etage_num", "salles_bain_num"])
    _compare(PF.impute_mode_job(spark, base), modes, ["type_bien", "ville", "source"])


def test_vocabulary_and_scaling(spark, chain):
    base, (_, _, _, imputed, modes) = chain
    vocab = {(r.column_name, r.value): r.code for r in PF.category_vocabulary_job(spark, base).collect()}
    for col in ["type_bien", "ville", "source"]:
        values = sorted(modes[col].dropna().unique())
        assert {v: vocab[(col, v)] for v in values} == {v: i for i, v in enumerate(values)}
    scaled = imputed.copy()
    for col in ["surface_m2", "prix_m2", "chambres_num", "etage_num", "salles_bain_num"]:
        v = imputed[col]
        sd = v.std(ddof=0)
        scaled[col] = (v - v.mean()) / sd if sd else np.where(v.notna(), 0.0, np.nan)
    _compare(PF.standard_scale_job(spark, base), scaled,
             ["surface_m2", "prix_m2", "chambres_num", "etage_num", "salles_bain_num"])


def test_title_case_values(spark, chain):
    base, _ = chain
    for r in PF.title_case_categories_job(spark, base).collect():
        assert r.titled == _title(r.value), (r.value, r.titled)
