"""Landed CSV files of any dataset: repaired bytes, inferred schemas, and the contracts with their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.parse import parse_date_strict
from civiclake.functions.portal import gunzip
from civiclake.functions.text import normalize_name
from civiclake.sources.landed_csv import fields_of, is_ignored_name, lines_of

INTEGER, DECIMAL = r"^-?(0|[1-9][0-9]*)\z", r"^-?(0|[1-9][0-9]*)([,.][0-9]+)?\z"
#: The types a column may get, in the order in which they are tried.
TYPES = ("integer", "decimal", "date")

CONTRACT_FIELDS = ["numero_contrato", "orgao", "fornecedor_doc", "objeto", "valor", "data_assinatura"]
AMOUNT = r"^[0-9]{1,16}(,[0-9]{1,2})?\z"


def repaired_files(raw_files: DataFrame) -> DataFrame:
    """Every CSV file decompressed, in UTF-8 without byte-order mark, its lines ended by line feeds.

    Columns: dataset, path, was_gzip, encoding, changed, content. A file that doesn't decompress
    keeps its bytes and has no encoding. Repairing a repaired file changes nothing.
    """
    name = F.substring_index("file_name", "?", 1)
    files = raw_files.where(~is_ignored_name(F.col("file_name")) & name.rlike(r"(?i)\.csv\z"))
    files = files.withColumn("was_gzip", F.coalesce(F.substring("content", 1, 2) == F.lit(b"\x1f\x8b"), F.lit(False)))
    files = files.withColumn("unpacked", gunzip(F.when(F.col("was_gzip"), F.col("content"))))
    files = files.withColumn("bytes", F.when(F.col("was_gzip"), F.col("unpacked")).otherwise(F.col("content")))
    as_latin = F.regexp_replace(F.decode("bytes", "ISO-8859-1"), "^(ï»¿)+", "")  # the mark's three bytes
    files = files.withColumn("latin", as_latin).withColumn("utf8", F.encode("latin", "ISO-8859-1").cast("string"))
    files = files.withColumn("encoding", F.when(F.is_valid_utf8("utf8"), "UTF-8").when(F.col("bytes").isNotNull(), "ISO-8859-1"))
    text = F.regexp_replace(F.when(F.col("encoding") == "UTF-8", F.col("utf8")).otherwise(F.col("latin")), r"(?<!\r)\r++\n", "\n")
    files = files.withColumn("repaired", F.coalesce(text.cast("binary"), "content"))
    return files.select("dataset", "path", "was_gzip", "encoding", (F.col("repaired") != F.col("content")).alias("changed"), F.col("repaired").alias("content"))


def readable(repaired: DataFrame) -> DataFrame:
    """(dataset, path, header, text) of the files that hold text."""
    files = repaired.where("encoding is not null and octet_length(content) > 0")
    files = files.select("dataset", "path", F.col("content").cast("string").alias("text"))
    return files.withColumn("header", F.split(F.element_at(lines_of(F.col("text")), 1), ";"))


def data_lines(files: DataFrame) -> DataFrame:
    """(dataset, path, header, line_no, line) for every line behind the header that isn't empty."""
    data = F.filter(lines_of(F.col("text")), lambda line, i: (i > 0) & (F.length(line) > 0))
    lines = files.select("dataset", "path", "header", F.posexplode(data).alias("pos", "line"))
    return lines.select("dataset", "path", "header", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def landed_fields(repaired: DataFrame) -> DataFrame:
    """(dataset, path, line_no, column_name, value): every field of every data line, NULL when empty or absent.

    Of a name that a header repeats only the first column counts.
    """
    lines = data_lines(readable(repaired)).withColumn("fields", fields_of(F.col("line")))
    named = F.transform(F.array_distinct("header"), lambda n: F.struct(n.alias("column_name"), F.try_element_at("fields", F.array_position("header", n).cast("int")).alias("value")))
    return lines.select("dataset", "path", "line_no", F.inline(named))


def column_profiles(repaired: DataFrame) -> DataFrame:
    """(dataset, column_name, type, files, filled, missing, whole, fraction) over all files of each dataset.

    The type is the first of integer (64 bits, no leading zeros), decimal and date (dd/MM/yyyy) that
    fits every value, else text. Each task tells for its own fields which types fit; those answers
    are combined, so one pass over the files is enough, however many there are. `whole` and
    `fraction` are the most digits before and after the decimal sign.
    """
    value = F.col("value")
    fits = {"integer": value.rlike(INTEGER) & value.try_cast("bigint").isNotNull(), "decimal": value.rlike(DECIMAL), "date": parse_date_strict(value).isNotNull()}
    found = landed_fields(repaired).groupBy("dataset", "column_name").agg(
        F.count("value").alias("filled"),
        F.count_if(value.isNull()).alias("missing"),
        F.max(F.length(F.regexp_extract(value, r"^-?([0-9]+)", 1))).alias("whole"),
        F.max(F.length(F.regexp_extract(value, r"[,.]([0-9]+)\z", 1))).alias("fraction"),
        *(F.bool_and(F.when(value.isNotNull(), fits[t])).alias(t) for t in TYPES),
    )
    headers = readable(repaired).select("dataset", F.explode(F.array_distinct("header")).alias("column_name"))
    files = headers.groupBy("dataset", "column_name").agg(F.count("*").alias("files"))
    kind = F.coalesce(*(F.when(F.col(t), t) for t in TYPES), F.lit("text"))
    none = F.lit(0).cast("long")
    return files.join(found, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", kind.alias("type"), "files", F.coalesce("filled", none).alias("filled"), F.coalesce("missing", none).alias("missing"), "whole", "fraction"
    )


def infer_schemas(repaired: DataFrame) -> DataFrame:
    """(dataset, column_name, type, files, filled, missing): see :func:`column_profiles`."""
    return column_profiles(repaired).drop("whole", "fraction")


def _contract_reason() -> Column:
    return (
        F.when(F.col("numero_contrato").isNull(), "no_number")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("signed").isNull(), "bad_date")
    )


def contract_files(repaired: DataFrame) -> DataFrame:
    """The readable files whose header has every column of a contract."""
    names = [n.upper() for n in CONTRACT_FIELDS]
    return readable(repaired).where(F.forall(F.array(*map(F.lit, names)), lambda n: F.array_contains("header", n)))


def contract_lines(repaired: DataFrame) -> DataFrame:
    """Every line of the procurement files, typed: the contract's columns, path, line_no, line and the reason it can't be used, if any."""
    lines = data_lines(contract_files(repaired)).withColumn("fields", fields_of(F.col("line")))
    field = lambda n: F.try_element_at("fields", F.array_position("header", F.lit(n.upper())).cast("int"))
    lines = lines.select("path", "line_no", "line", *(field(n).alias(n) for n in CONTRACT_FIELDS))
    amount = F.when(F.col("valor").rlike(AMOUNT), F.replace("valor", F.lit(","), F.lit(".")).try_cast("decimal(18,2)"))
    lines = lines.withColumns({"amount": amount, "signed": parse_date_strict(F.col("data_assinatura"))})
    return lines.select(*CONTRACT_FIELDS[:4], F.col("amount").alias("valor"), F.col("signed").alias("data_assinatura"), "path", "line_no", "line", _contract_reason().alias("reason"))


def contracts(lines: DataFrame) -> DataFrame:
    """One row per contract, with the number of files that list it; lines equal in every column are one contract."""
    listed = lines.where("reason is null").select(*CONTRACT_FIELDS, "path").distinct()
    return listed.groupBy(*CONTRACT_FIELDS).agg(F.count("*").alias("files"))


def unreadable_contract_lines(lines: DataFrame) -> DataFrame:
    return lines.where("reason is not null").select("path", "line_no", "line", "reason")


def spending_by_agency(contracts: DataFrame) -> DataFrame:
    """Yearly contracts and spending of each agency, and the share of its largest supplier.

    An agency is its normalized name. Values are first summed for each supplier, so no agency's
    contracts have to meet in one task. Contracts without supplier count in the totals only.
    """
    signed = contracts.where("orgao is not null").select(normalize_name(F.col("orgao")).alias("agency"), F.year("data_assinatura").alias("year"), "fornecedor_doc", "valor")
    by_supplier = signed.groupBy("agency", "year", "fornecedor_doc").agg(F.count("*").alias("n"), F.sum("valor").alias("value"))
    top = F.min(F.when(F.col("fornecedor_doc").isNotNull(), F.struct((-F.col("value")).alias("negative"), "fornecedor_doc")))
    found = by_supplier.groupBy("agency", "year").agg(
        F.sum("n").alias("contracts"),
        F.sum("value").cast("decimal(28,2)").alias("total_value"),
        F.count("fornecedor_doc").alias("suppliers"),
        top.alias("top"),
    )
    share = F.try_divide(-F.col("top.negative").cast("double"), F.col("total_value").cast("double"))
    return found.select("agency", "year", "contracts", "total_value", "suppliers", F.col("top.fornecedor_doc").alias("top_supplier"), share.alias("top_share"))
