"""Column names and types of the listing data model.

Column names stay French, as the source data names them: ``prix`` price
(MAD), ``ville`` city, ``quartier`` district, ``type_bien`` property type,
``titre`` title, ``nb_chambres`` bedrooms, ``nb_salles_bain`` bathrooms,
``etage`` floor.  ``Inconnu`` means unknown and is data, not a null.
"""

from pyspark.sql import types as T

# The five 0/1 amenity columns: parking, lift, balcony, pool, garden.
FLAGS = ["parking", "ascenseur", "balcon", "piscine", "jardin"]

# The 18 listing columns, in snapshot order, with their Spark types.
LISTING_FIELDS = [
    ("id_annonce", T.StringType()),
    ("source", T.StringType()),
    ("type_bien", T.StringType()),
    ("ville", T.StringType()),
    ("prix", T.DoubleType()),
    ("surface_m2", T.DoubleType()),
    ("nb_chambres", T.StringType()),
    ("nb_salles_bain", T.StringType()),
    ("etage", T.StringType()),
    ("parking", T.IntegerType()),
    ("ascenseur", T.IntegerType()),
    ("balcon", T.IntegerType()),
    ("piscine", T.IntegerType()),
    ("jardin", T.IntegerType()),
    ("titre", T.StringType()),
    ("description", T.StringType()),
    ("url", T.StringType()),
    ("date_scraping", T.DateType()),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# A landed raw row carries its landing order and its cycle on top of the listing.
RAW_FIELDS = [
    ("row_id", T.LongType()),
    ("batch_id", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
] + LISTING_FIELDS
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Clean snapshot: the listing columns, the two derived columns and row_id.
CLEAN_COLUMNS = LISTING_COLUMNS + ["prix_m2", "score_equipements", "row_id"]

# Warehouse fact table columns in table order.
FACT_FIELDS = [
    ("id", T.LongType()),
    ("id_annonce", T.StringType()),
    ("url", T.StringType()),
    ("titre", T.StringType()),
    ("prix", T.DoubleType()),
    ("surface_m2", T.DoubleType()),
    ("nb_chambres", T.StringType()),
    ("nb_salles_bain", T.StringType()),
    ("etage", T.StringType()),
    ("parking", T.IntegerType()),
    ("ascenseur", T.IntegerType()),
    ("balcon", T.IntegerType()),
    ("piscine", T.IntegerType()),
    ("jardin", T.IntegerType()),
    ("description", T.StringType()),
    ("date_scraping", T.DateType()),
    ("id_loc", T.LongType()),
    ("id_type", T.LongType()),
    ("id_source", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
]
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])

# Sources the pipeline expects in every cycle, in their dedup precedence.
SOURCES = ["Avito", "Mubawab"]

# Default value for an unknown city, district or source.
UNKNOWN = "Inconnu"
