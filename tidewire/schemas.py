"""Fixed schemas of the news-event feed and of the serving tables.

The feed files are headerless and positional, so the column lists below are
the only source of column names.  Event ids are 64-bit and scores are doubles;
mentions stay all-text, as delivered, and are typed where they are used.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of one coded event, in the feed's file order (61 fields).
EVENT_COLUMNS = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode", "Actor1Geo_ADM1Code",
    "Actor1Geo_ADM2Code", "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode", "Actor2Geo_ADM1Code",
    "Actor2Geo_ADM2Code", "Actor2Geo_Lat", "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_ADM1Code",
    "ActionGeo_ADM2Code", "ActionGeo_Lat", "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
]

_EVENT_LONG = {"GLOBALEVENTID"}
_EVENT_INT = {
    "SQLDATE", "MonthYear", "Year", "IsRootEvent", "QuadClass", "NumMentions",
    "NumSources", "NumArticles", "Actor1Geo_Type", "Actor2Geo_Type", "ActionGeo_Type",
}
_EVENT_DOUBLE = {
    "FractionDate", "GoldsteinScale", "AvgTone",
    "Actor1Geo_Lat", "Actor1Geo_Long", "Actor2Geo_Lat", "Actor2Geo_Long",
    "ActionGeo_Lat", "ActionGeo_Long",
}


def _event_type(name: str) -> T.DataType:
    if name in _EVENT_LONG:
        return T.LongType()
    if name in _EVENT_INT:
        return T.IntegerType()
    if name in _EVENT_DOUBLE:
        return T.DoubleType()
    return T.StringType()


EVENTS = T.StructType([T.StructField(c, _event_type(c), True) for c in EVENT_COLUMNS])

# Column names of one mention of an event in a document (16 text fields).
MENTION_COLUMNS = [
    "GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionType",
    "MentionSourceName", "MentionIdentifier", "SentenceID", "Actor1CharOffset",
    "Actor2CharOffset", "ActionCharOffset", "InRawText", "Confidence",
    "MentionDocLen", "MentionDocTone", "MentionDocTranslationInfo", "Extras",
]
MENTIONS = T.StructType([T.StructField(c, T.StringType(), True) for c in MENTION_COLUMNS])

# Column names of one knowledge-graph record (27 text fields).  The feed spells
# the quotations column with a trailing dot; it is named without one here so
# that it can be selected unquoted.
GKG_COLUMNS = [
    "GKGRECORDID", "V2_1DATE", "V2SOURCECOLLECTIONIDENTIFIER", "V2SOURCECOMMONNAME",
    "V2DOCUMENTIDENTIFIER", "V1COUNTS", "V2_1COUNTS", "V1THEMES",
    "V2ENHANCEDTHEMES", "V1LOCATIONS", "V2ENHANCEDLOCATIONS", "V1PERSONS",
    "V2ENHANCEDPERSONS", "V1ORGANIZATIONS", "V2ENHANCEDORGANIZATIONS", "V1_5TONE",
    "V2_1ENHANCEDDATES", "V2GCAM", "V2_1SHARINGIMAGE", "V2_1RELATEDIMAGES",
    "V2_1SOCIALIMAGEEMBEDS", "V2_1SOCIALVIDEOEMBEDS", "V2_1QUOTATIONS",
    "V2_1ALLNAMES", "V2_1AMOUNTS", "V2_1TRANSLATIONINFO", "V2EXTRASXML",
]
GKG = T.StructType([T.StructField(c, T.StringType(), True) for c in GKG_COLUMNS])

# Article text landed by the enrichment step, one row per distinct link and event date.
NEWS_COLUMNS = ["SOURCEURL", "HashURL", "SQLDATE", "NewsText"]
NEWS = T.StructType([
    T.StructField("SOURCEURL", T.StringType(), True),
    T.StructField("HashURL", T.StringType(), True),
    T.StructField("SQLDATE", T.IntegerType(), True),
    T.StructField("NewsText", T.StringType(), True),
])

# One fetch attempt of an article page.
PAGES = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("html", T.StringType(), True),
])

BATCH_ID = T.StructField("batch_id", T.StringType(), True)


def with_batch(schema: T.StructType) -> T.StructType:
    """The schema with the batch stamp appended as a string column."""
    return T.StructType(list(schema.fields) + [BATCH_ID])


FEED_SCHEMAS = {
    "export": EVENTS,
    "mentions": MENTIONS,
    "gkg": GKG,
    "news": NEWS,
}

# File-name suffix of each raw file kind; the knowledge-graph files use a
# lower-case extension.
RAW_SUFFIX = {
    "export": ".export.CSV",
    "mentions": ".mentions.CSV",
    "gkg": ".gkg.csv",
}

# Serving tables: (name, type, nullable) per column.
SERVING_TABLES = {
    "top_events": [
        ("country_code", "varchar(3)", False),
        ("total", "bigint", False),
    ],
    "top_channels": [
        ("mention_source_name", "text", True),
        ("total", "bigint", True),
    ],
    "news_to_show": [
        ("word", "text", True),
        ("count", "bigint", True),
    ],
    "top_mentions": [
        ("globaleventid", "bigint", False),
        ("total", "bigint", False),
        ("year_month", "varchar(6)", False),
        ("avg_tone", "bigint", False),
        ("event_code", "varchar(32)", False),
        ("year_month_int", "int", True),
    ],
}

# Suffixes of the three archive kinds, as the feed names them.
KIND_SUFFIXES = (
    (".export.CSV.zip", "export"),
    (".mentions.CSV.zip", "mentions"),
    (".gkg.csv.zip", "gkg"),
)
