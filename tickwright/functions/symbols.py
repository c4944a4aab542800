"""Ticker symbol normalization."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def normalize_symbol(symbol: Column | str) -> Column:
    """Normalize a symbol to Unicode NFKC, trim spaces and uppercase ASCII letters.

    Spark has no Unicode normalization, so an Arrow UDF applies it once per distinct symbol in
    each batch.
    """

    @arrow_udf("string")
    def normalize(symbols: pa.Array) -> pa.Array:
        encoded = symbols.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFKC", value).strip(" ")
            for value in encoded.dictionary.tolist()
        ]
        return pc.ascii_upper(pa.array(normalized, pa.string())).take(encoded.indices)

    return normalize(symbol)
