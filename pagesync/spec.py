"""Entity specs: which JSON fields a document carries, how they stage, check and type.

An invoice or expense is described once here; every operator (flatten, contract checks,
typing, last-version collapse, upsert) is driven by the spec, so a new document kind of
the same API needs only a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Staged invoice fields, in staging-column order. Each is read at `$.<name>`, except
# `num`, which is read at `$.number`.
INVOICE_FIELDS = """
id custom_id document_type proforma_followup_document correction_id num number_format_id
variable_symbol your_name your_street your_city your_zip your_country your_registration_no
your_vat_no your_local_vat_no client_name client_street client_city client_zip client_country
client_registration_no client_vat_no client_local_vat_no client_has_delivery_address
client_delivery_name client_delivery_street client_delivery_city client_delivery_zip
client_delivery_country subject_id subject_custom_id generator_id related_id paypal gopay token
status order_number issued_on taxable_fulfillment_due due due_on sent_at paid_on
reminder_sent_at cancelled_at uncollectible_at locked_at webinvoice_seen_on note footer_note
private_note tags bank_account iban swift_bic iban_visibility show_already_paid_note_in_pdf
payment_method custom_payment_method hide_bank_account currency exchange_rate language
transferred_tax_liability supply_code oss vat_price_mode subtotal total native_subtotal
native_total remaining_amount remaining_native_amount html_url public_html_url url pdf_url
subject_url created_at updated_at
""".split()

# Staged expense fields, in staging-column order, with the same path rule.
EXPENSE_FIELDS = """
id custom_id num original_number variable_symbol supplier_name supplier_street supplier_city
supplier_zip supplier_country supplier_registration_no supplier_vat_no supplier_local_vat_no
subject_id status document_type issued_on taxable_fulfillment_due received_on due_on
remind_due_date paid_on locked_at description private_note tags bank_account iban swift_bic
payment_method custom_payment_method currency exchange_rate transferred_tax_liability
vat_price_mode supply_code proportional_vat_deduction tax_deductible subtotal total
native_subtotal native_total html_url url subject_url created_at updated_at
""".split()

# Staging columns read from a JSON key of another name.
PATH_OVERRIDES = {"num": "number"}

# Every staged text is at most this many UTF-8 bytes; longer values stage as NULL.
STAGED_MAX_BYTES = 500

AUDIT_COLUMNS = ["upd_dt", "upd_by", "crtd_dt", "crtd_by"]


@dataclass(frozen=True)
class EntitySpec:
    """How one document kind of the API is staged, checked, typed and merged."""

    entity: str  # value of the raw log's `entity` column and the listing URL segment
    fields: list[str]  # staged columns, in order
    id_is_number: bool  # invoice ids are read as numbers when staged; expense ids as text
    key: list[str]  # merge key in the target
    id_column: str  # surrogate id of the target
    renames: dict[str, str]  # staged column -> typed column, for those renamed
    typed_text: list[str]  # staged text copied unchanged into the typed source
    widths: dict[str, int]  # staged column -> max UTF-8 bytes allowed by the target
    width_codes: dict[str, str]  # staged column -> reason code of a width failure
    check_id: bool  # whether a non-integer staged id is a contract failure
    updated: list[str]  # typed columns overwritten on match, in target order
    preserved: list[str] = field(default_factory=list)  # target columns the sync never writes

    @property
    def target_columns(self) -> list[str]:
        cols = [self.id_column]
        if "your_name" in self.key:
            cols.append("your_name")
        cols.append("id_source")
        return cols + self.updated + self.preserved + AUDIT_COLUMNS

    @property
    def typed_columns(self) -> list[str]:
        """Typed merge-source columns, after import_id and pos."""
        cols = ["id_source"]
        if "your_name" in self.key:
            cols.append("your_name")
        return cols + self.updated

    def path(self, column: str) -> str:
        return PATH_OVERRIDES.get(column, column)


INVOICES = EntitySpec(
    entity="invoices",
    fields=INVOICE_FIELDS,
    id_is_number=True,
    key=["id_source", "your_name"],
    id_column="invoice_id",
    renames={"id": "id_source", "client_registration_no": "client_ic"},
    typed_text=["your_name", "num", "document_type", "client_name", "client_registration_no", "tags"],
    widths={"tags": 90, "client_registration_no": 20, "document_type": 80},
    width_codes={
        "tags": "tags_width",
        "client_registration_no": "client_ic_width",
        "document_type": "document_type_width",
    },
    check_id=False,
    updated=[
        "num", "document_type", "variable_symbol", "issued_on",
        "client_name", "client_ic", "subtotal", "tags",
    ],
)

EXPENSES = EntitySpec(
    entity="expenses",
    fields=EXPENSE_FIELDS,
    id_is_number=False,
    key=["id_source"],
    id_column="expense_id",
    renames={"id": "id_source", "supplier_registration_no": "supplier_ic"},
    typed_text=["num", "supplier_name", "supplier_registration_no", "tags"],
    widths={"tags": 90, "supplier_registration_no": 20},
    width_codes={"tags": "tags_width", "supplier_registration_no": "supplier_ic_width"},
    check_id=True,
    updated=[
        "num", "variable_symbol", "issued_on", "supplier_name",
        "supplier_ic", "subtotal", "tags",
    ],
    preserved=["deletion_type", "del_flg", "deleted_dt", "client_checked_flg"],
)

SPECS = {s.entity: s for s in (INVOICES, EXPENSES)}

ID_TYPE = T.DecimalType(38, 0)
AMOUNT_TYPE = T.DecimalType(38, 10)

_TYPED = {
    "id_source": ID_TYPE,
    "variable_symbol": ID_TYPE,
    "subtotal": AMOUNT_TYPE,
    "issued_on": T.DateType(),
    "deleted_dt": T.TimestampNTZType(),
    "upd_dt": T.TimestampNTZType(),
    "crtd_dt": T.TimestampNTZType(),
    "invoice_id": T.LongType(),
    "expense_id": T.LongType(),
}


def column_type(name: str) -> T.DataType:
    return _TYPED.get(name, T.StringType())


def target_schema(spec: EntitySpec) -> T.StructType:
    return T.StructType([T.StructField(c, column_type(c)) for c in spec.target_columns])


def staging_schema(spec: EntitySpec) -> T.StructType:
    return T.StructType(
        [T.StructField("import_id", T.LongType()), T.StructField("pos", T.IntegerType())]
        + [T.StructField(f, T.StringType()) for f in spec.fields]
    )


RAW_LOG_SCHEMA = T.StructType([
    T.StructField("import_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("response_json", T.StringType()),
])

TOKEN_LOG_SCHEMA = T.StructType([
    T.StructField("token_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("used_flg", T.StringType()),
    T.StructField("crtd_dt", T.TimestampNTZType()),
    T.StructField("crtd_by", T.StringType()),
])

PAGE_FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("account", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

TOKEN_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Max UTF-8 bytes of a stored token, the width of the token log's column.
TOKEN_MAX_BYTES = 800
