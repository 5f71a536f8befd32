"""The shop's CSV dialect: ';'-separated UTF-8 text with a header, quoted only where needed.

Values may hold newlines, ';', quotes, padding and U+FFFD, so the reader uses multi-line
records and keeps white space, and the writer keeps white space and writes LF line ends
(a CRLF line separator would also rewrite newlines inside values). A multi-line CSV file
cannot be split, so read parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import written_once

# The shop's own CSV headers mapped to our column names, in file order.
PRODUCT_HEADERS = {
    "Cod_Produto": "product_id", "Imagem": "image", "Nome": "name", "Observações": "notes",
    "Preço": "list_price", "Estoque Atual": "stock", "Código Extra": "extra_code",
    "Categoria": "category", "Sub Categoria": "subcategory", "Unidade": "unit",
    "Fornecedor Principal": "main_supplier", "Código Ref.": "ref_code", "Marca": "brand",
    "Estoque Min.": "min_stock", "Estoque Max.": "max_stock", "Promoção": "promo_flag",
    "Data Inicial": "promo_start", "Data Final": "promo_end", "Preço Promocional": "promo_price",
    "Status": "status", "Kit / Combo": "bundle_flag",
}
CUSTOMER_HEADERS = {
    "Cod_Cliente": "customer_id", "Nome": "name", "Débito_Crédito": "balance", "Observações": "notes",
    "Data_Nasc": "birth_date", "RG/IE": "state_id", "Tipo_Pessoa": "person_type", "CPF_CNPJ": "tax_id",
    "Endereço": "street", "Número": "street_number", "Complemento": "address_extra", "Bairro": "district",
    "Cidade": "city", "Estado": "state", "CEP": "postcode", "Sexo": "sex", "Telefone": "phone",
    "Email": "email", "Informações Extras": "extra_info", "Pai": "father_name", "Mãe": "mother_name",
}
SALES_HEADERS = {
    "Cod.Venda": "sale_id", "Data": "sold_at", "Cod_Cliente": "customer_id", "Tema": "theme",
    "Cod_Produto": "product_id", "Qtd": "qty", "Vlr_Unitario_Produto": "unit_price",
    "Desconto_Item": "discount_pct", "Total": "total", "Observacoes": "note",
}

READ_OPTIONS = {
    "sep": ";", "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "encoding": "UTF-8", "inferSchema": "false", "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
    # Timestamps keep their microseconds (the default text format stops at milliseconds).
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV table as text columns. An empty field is null; a quoted empty field is the
    empty string."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_shop_file(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """One of the shop's files, or a folder of its parts, under our column names.

    ``row_pos`` numbers the rows from 1: files in name order, then the rows of each file. Columns
    that the file lacks are null. The text is parsed once, into the work folder: places
    within a file are read off the task that parsed it, and must not change afterwards.
    """
    df = read_csv(spark, path).withColumns({"_file": F.col("_metadata.file_path"), "_at": F.monotonically_increasing_id()})
    df = written_once(df.toDF(*[headers.get(c, c) for c in df.columns]))
    # One row per file.
    files = df.groupBy("_file").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    absent = {c: F.lit(None).cast("string") for c in headers.values() if c not in df.columns}
    return (df.join(F.broadcast(starts), "_file").withColumn("row_pos", F.col("_at") + F.col("_shift"))
            .drop("_file", "_at", "_shift").withColumns(absent))


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None,
              compression: str | None = None) -> None:
    """Write a table in the shop's dialect to a new folder (never over an existing one)."""
    if headers:
        back = {ours: theirs for theirs, ours in headers.items()}
        df = df.select(*[F.col(c).alias(back[c]) for c in back if c in df.columns])
    writer = df.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """The shop's product file as raw catalog columns, in file order."""
    return read_shop_file(spark, path, PRODUCT_HEADERS)


def scan_customers(spark: SparkSession, path: str) -> DataFrame:
    """The shop's customer file as raw registry columns, in file order."""
    return read_shop_file(spark, path, CUSTOMER_HEADERS)


def scan_sales(spark: SparkSession, path: str) -> DataFrame:
    """The shop's sales file as raw ledger columns, in file order; a missing file gives an empty
    ledger."""
    try:
        return read_shop_file(spark, path, SALES_HEADERS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        schema = ", ".join(f"`{c}` string" for c in SALES_HEADERS.values())
        return spark.createDataFrame([], schema + ", row_pos bigint")
