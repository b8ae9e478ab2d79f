"""Specs for the four mirrored tables, with their columns in storage order.

Names, types and lengths match the CRM, which uses German terms: *Objekt* is a building,
*WE* an apartment, *Gew.* a commercial unit, *Stellplatz* a parking space, *Eigentümer* an owner,
*Vertrag* a contract, *SEV* the management of a single unit and *Wohnfläche* floor area.
"""

from __future__ import annotations

from dataclasses import replace

from estatemirror.model.spec import PRIMARY_KEY, ColumnSpec, TableSpec

ID_LENGTH = 18
AREA_TYPE = "decimal(5,2)"
COORDINATE_TYPE = "decimal(10,7)"
MONEY_TYPE = "decimal(18,0)"


def default_source_field(column_name: str) -> str:
    """Derive a column's default source field, e.g. ``Bauart__c`` (custom) or ``OwnerId`` (standard)."""
    if "__" in column_name:
        return column_name.capitalize()
    return column_name.title().replace("_", "")


def _column(
    name: str, data_type: str, source: str | None = None, **kwargs
) -> ColumnSpec:
    return ColumnSpec(
        name, data_type, source=source or default_source_field(name), **kwargs
    )


def _text_column(
    name: str, length: int | None = None, source: str | None = None, **kwargs
) -> ColumnSpec:
    return _column(name, "string", source, max_length=length, **kwargs)


def _id_column(name: str, source: str | None = None, **kwargs) -> ColumnSpec:
    return _text_column(name, ID_LENGTH, source, **kwargs)


def _role_column(name: str, source: str | None = None) -> ColumnSpec:
    return _id_column(name, source, parent="accounts")


def _checkbox_column(name: str, **kwargs) -> ColumnSpec:
    return _column(name, "boolean", default="false", **kwargs)


def _without_source(*columns: ColumnSpec) -> list[ColumnSpec]:
    return [replace(column, source=None) for column in columns]


def _address_columns(prefix: str) -> list[ColumnSpec]:
    return [
        _text_column(f"{prefix}_street"),
        _text_column(f"{prefix}_city", 100),
        _text_column(f"{prefix}_state", 100),
        _text_column(f"{prefix}_postal_code", 20),
        _text_column(f"{prefix}_country", 100),
        _column(f"{prefix}_latitude", COORDINATE_TYPE),
        _column(f"{prefix}_longitude", COORDINATE_TYPE),
    ]


def _building_address_columns() -> list[ColumnSpec]:
    parts = (
        "Street",
        "City",
        "StateCode",
        "PostalCode",
        "CountryCode",
        "Latitude",
        "Longitude",
    )
    return [
        replace(column, source=f"Address__{part}__s")
        for column, part in zip(_address_columns("address"), parts)
    ]


_PRIMARY_KEY = _id_column(PRIMARY_KEY, required=True)
_AUDIT_COLUMNS = (
    _id_column("created_by_id", required=True),
    _column("created_date", "timestamp_ntz", required=True, default="localtimestamp()"),
    _id_column("last_modified_by_id", required=True),
    _column(
        "last_modified_date", "timestamp_ntz", required=True, default="localtimestamp()"
    ),
)
_CONSENT_CAVEAT = "Never fetched, so always false. Do not read it as consent."

ACCOUNTS = TableSpec(
    name="accounts",
    source_object="Account",
    comment="People and firms: owners, tenants and service providers.",
    columns=(
        _PRIMARY_KEY,
        _text_column("name", 255, required=True),
        _text_column("salutation", 40),
        _text_column("first_name", 40),
        _text_column("last_name", 80),
        _text_column("middle_name", 40),
        _text_column("suffix", 40),
        *_without_source(
            _text_column("account_number", 40), _text_column("account_site", 80)
        ),
        _id_column("owner_id", required=True),
        _id_column("record_type_id"),
        _id_column(
            "parent_id",
            parent="accounts",
            comment="The next account up. A row may name itself.",
        ),
        _column("account_balance", MONEY_TYPE, "Account_Balance__c"),
        *_without_source(_column("annual_revenue", MONEY_TYPE)),
        _text_column("person_email", 255),
        _text_column("person_mobile_phone", 40),
        _text_column("person_home_phone", 40),
        _text_column("person_other_phone", 40),
        *_without_source(_text_column("person_assistant_name", 40)),
        _text_column("person_assistant_phone", 40),
        _text_column("phone", 40),
        _text_column("email__c", 255),
        _text_column("email_2__pc", 255),
        _text_column("email_2__c", 255),
        _text_column("mobile_phone__c", 40),
        _text_column("other_mobile_phone__pc", 40),
        _text_column("other_phone__c", 40),
        _text_column("fax", 40),
        _text_column("website", 255),
        *_address_columns("billing"),
        *_address_columns("shipping"),
        *_address_columns("person_mailing"),
        *_without_source(*_address_columns("person_other")),
        _text_column("account_source", 100),
        _text_column("industry", 100),
        *_without_source(
            _text_column("ownership", 100),
            _text_column("rating", 50),
            _text_column("type", 100),
            _text_column("person_lead_source", 100),
            _text_column("person_gender_identity", 50),
            _text_column("person_pronouns", 50),
        ),
        _text_column("contact_import_sourc__pc", 100),
        _text_column("account_type__c"),
        _text_column("contacttype__pc"),
        _column("person_birthdate", "date"),
        _text_column("person_title", 80),
        _text_column("person_department", 80),
        *_without_source(
            _checkbox_column("person_do_not_call", comment=_CONSENT_CAVEAT),
            _checkbox_column("person_has_opted_out_of_email", comment=_CONSENT_CAVEAT),
            _checkbox_column("person_has_opted_out_of_fax", comment=_CONSENT_CAVEAT),
        ),
        _checkbox_column("is_customer_portal"),
        _column("number_of_employees", "int"),
        *_without_source(_text_column("sic", 20)),
        _text_column("sic_desc", 80),
        *_without_source(_text_column("ticker_symbol", 20)),
        _text_column("bankverbindung_iban__c", 40, "Bankverbindung_IBAN__c"),
        _text_column("freistellungs_bescheinigung__c", 10),
        _text_column("inside_id__pc", 40, "Inside_ID__pc"),
        _text_column("community_user_id__pc", 20, "Community_user_ID__pc"),
        _text_column("default_community_userid__c", 50, "Default_community_userID__c"),
        _column("community_user_calculation__c", "int"),
        _column("created_by_auto_flow__c", "int"),
        _id_column("person_individual_id"),
        _id_column("person_reports_to_id"),
        _id_column(
            "flowtoolkit__latest_form_submission__c",
            "FlowToolKit__Latest_Form_Submission__c",
        ),
        _id_column(
            "flowtoolkit__latest_form_submission__pc",
            "FlowToolKit__Latest_Form_Submission__pc",
        ),
        _id_column("campaign__pc"),
        _text_column("description"),
        *_without_source(_text_column("tier", 2)),
        _text_column("jigsaw", 20),
        _text_column("source_system_identifier", 85),
        *_AUDIT_COLUMNS,
        _column(
            "person_last_cu_request_date", "timestamp_ntz", "PersonLastCURequestDate"
        ),
        _column(
            "person_last_cu_update_date", "timestamp_ntz", "PersonLastCUUpdateDate"
        ),
    ),
)

OBJEKTS = TableSpec(
    name="objekts",
    source_object="Objekt__c",
    comment="Managed buildings.",
    columns=(
        _PRIMARY_KEY,
        _text_column("name", 80, required=True),
        _text_column("objekt_id__c", 20, "Objekt_ID__c"),
        *_building_address_columns(),
        _column(
            "anzahl_we__c",
            "int",
            "Anzahl_WE__c",
            comment="Declared number of apartments.",
        ),
        _column(
            "anzahl_gew__c",
            "int",
            "Anzahl_Gew__c",
            comment="Declared number of commercial units.",
        ),
        _column(
            "anzahl_stellplaz__c",
            "int",
            "Anzahl_Stellplaz__c",
            comment="Declared parking spaces.",
        ),
        _column("number_of_other_unit_types__c", "int"),
        _column(
            "apartment_unit__c",
            "int",
            comment="How many apartments the source had on record.",
        ),
        _column("gewerbeeinheiten__c", "int"),
        _column("stellplatze__c", "int"),
        *_without_source(
            _column("total_vertrage__c", "int", comment="How many contracts it has.")
        ),
        _column("in_management_this_year__c", "int"),
        _column("in_management_next_year__c", "int"),
        _column(
            "vertragsende_letzter_sev_vertrag__c",
            "date",
            "Vertragsende_letzter_SEV_Vertrag__c",
        ),
        _column("verwaltervertragsende__c", "date"),
        _column("difference_we__c", "int", "Difference_WE__c"),
        _column("difference_gew__c", "int", "Difference_GEw__c"),
        _column("different_stellplatz__c", "int"),
        _column("total_houses_and_offices__c", "int"),
        _column("wohn_gewerbeeinheiten__c", "int", "Wohn_Gewerbeeinheiten__c"),
        _column(
            "check_today_with_last_sev_date__c",
            "boolean",
            "Check_today_with_last_SEV_date__c",
        ),
        _column("check_today_with_last_vertrage_date__c", "boolean"),
        _text_column("city_group__c", 100),
        _text_column("management_level__c", 100),
        _text_column("property_manager__c", 255),
        _text_column("verwaltungsstatus__c", 100),
        _text_column("id_name__c", 255, "ID_Name__c"),
        _text_column("view_link__c", source="view_link__c"),
        _role_column("eigentumer__c"),
        *_without_source(_role_column("eigentumer2__c")),
        _role_column("hausmeister__c"),
        _role_column("hausreinigung__c"),
        _role_column("elektro__c"),
        _role_column("heizung_sanitar__c", "Heizung_Sanitar__c"),
        _role_column("messdienstleister__c"),
        _role_column("schlusseldienst__c"),
        _role_column("versicherungsmakler__c"),
        _role_column("wasserschadenbehebung__c"),
        _role_column("winterdienst__c"),
        _role_column("management_companyold__c"),
        _id_column("hausverwaltung__c"),
        _id_column("objektbuchhalter__c"),
        _id_column(
            "owner_id",
            required=True,
            comment="The user or group in charge, not the legal owner.",
        ),
        _text_column("contract_origin_objekt__c", 100),
        _text_column("name_system__c", 100),
        _text_column("priority__c", 50),
        _text_column("type_weg_mv__c", 50, "Type_WEG_MV__c"),
        _text_column("objekt_emailaddress__c", 255),
        _text_column("owners_emails__c"),
        _text_column("tenants_emails__c"),
        *_without_source(_text_column("advisory_board_emails__c")),
        _text_column("picture__c", 255),
        _text_column("letzte_abrechnung__c", source="Letzte_Abrechnung__c"),
        _text_column("allgemeine_hinweise__c", source="Allgemeine_Hinweise__c"),
        _text_column(
            "status_objektbuchhaltung__c", source="Status_Objektbuchhaltung__c"
        ),
        _checkbox_column("checked_and_confirmed__c"),
        *_without_source(_checkbox_column("not_included_in_reports__c")),
        _text_column("impower__c", 255),
        *_AUDIT_COLUMNS,
    ),
)

UNITS = TableSpec(
    name="units",
    source_object="Hausunit__c",
    comment="Apartments, shops, parking spaces and store rooms.",
    columns=(
        _PRIMARY_KEY,
        _text_column("name", 80, required=True),
        _text_column("description__c", 80),
        _id_column(
            "objekt__c",
            required=True,
            parent="objekts",
            cascade=True,
            comment="The building it is in.",
        ),
        _text_column("type_of_unit__c", 50),
        _text_column("bauart__c", 50),
        _column("wohnflache__c", AREA_TYPE, comment="Floor area in square metres."),
        _column("heizflache__c", AREA_TYPE, comment="Heated area in square metres."),
        _text_column("accounting_id__c", 20, "AccountingID__c"),
        _text_column("impower_unit_id__c", 99, "Impower_Unit_ID__c"),
        _column(
            "count_active_sev_contracts__c", "int", "Count_active_SEV_contracts__c"
        ),
        _column("count_vertrage__c", "int"),
        _column("last_vertrag_start_date__c", "date"),
        _column("last_vertrage_end_date__c", "date"),
        *_without_source(_id_column("oldeigentumer__c")),
        _text_column("objekt_text__c", 255),
        _text_column("owner_note__c", 200),
        _column("trigger__c", "int"),
        *_AUDIT_COLUMNS,
    ),
)

LINKS = TableSpec(
    name="owner_relationships",
    source_object="Beziehung_zur_Einheit__c",
    comment="Links that give a unit to an owner for a period.",
    columns=(
        _PRIMARY_KEY,
        _text_column("name", 80, required=True),
        _id_column("owner__c", parent="accounts"),
        _id_column("unit__c", parent="units", cascade=True),
        _id_column(
            "parent_objekt__c", "Parent_Objekt__c", parent="objekts", cascade=True
        ),
        _id_column("owner_id", required=True),
        _column("start_date__c", "date"),
        _column("end_date__c", "date"),
        _column(
            "active__c",
            "boolean",
            comment="Whether the period covered the day it was fetched.",
        ),
        _text_column("haus_unit_description__c", 255),
        _text_column("objekt_name__c", 255),
        *_AUDIT_COLUMNS,
    ),
)

# Listed in load order: parent tables before their children.
SYNCED_TABLES = (ACCOUNTS, OBJEKTS, UNITS)
ALL_TABLES = (*SYNCED_TABLES, LINKS)

# Foreign keys from a building to its owners and service providers.
ROLE_COLUMNS = tuple(column.name for column in OBJEKTS.foreign_keys)

# The source fields of the account export.
EXPORTED_FIELDS = ("Id", "Name", "FirstName", "LastName", "IsPersonAccount")

UNIT_TYPES = ("apartment", "commercial", "parking", "storage")

# Maps each unit count column of a building to the unit type it counts.
UNIT_COUNT_COLUMNS = {
    "apartment_unit__c": "apartment",
    "gewerbeeinheiten__c": "commercial",
    "stellplatze__c": "parking",
}

# Customer contract types, for a whole building and a single unit respectively.
MANAGEMENT = "management"
SINGLE_UNIT = "SEV"
