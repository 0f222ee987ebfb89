"""Small hand-built raw listing rows for edge-case tests (all values made up for the tests)."""

import datetime as dt

from darna.schema import RAW_SCHEMA

D = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 1, 10, 0)


def raw_row(row_id, source="Avito", titre="T", ville="Rabat", prix=1_000_000.0, surface=100.0, type_bien="villa",
            url=None, batch_id="20240301_100000", flags=(1, 0, 1, 0, 0), nb_chambres="3", etage="2",
            nb_salles_bain="1", description="d", date_scraping=D):
    url = url or f"https://www.avito.example/fr/x/{row_id}.htm"
    return (row_id, batch_id, T0, f"id{row_id}", url, source, date_scraping, titre, prix, ville, surface,
            nb_chambres, nb_salles_bain, etage, description, type_bien, *flags)


def raw_df(spark, rows):
    ordered = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12], r[13], r[14],
                r[15], r[16], r[17], r[18], r[19], r[20]) for r in rows]
    names = ["row_id", "batch_id", "landed_at", "id_annonce", "url", "source", "date_scraping", "titre", "prix",
             "ville", "surface_m2", "nb_chambres", "nb_salles_bain", "etage", "description", "type_bien",
             "parking", "ascenseur", "balcon", "piscine", "jardin"]
    schema = dict((f.name, f.dataType) for f in RAW_SCHEMA.fields)
    from pyspark.sql import types as T
    st = T.StructType([T.StructField(n, schema[n], True) for n in names])
    return spark.createDataFrame(ordered, st)
