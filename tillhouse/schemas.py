"""Schemas for the ERP entities and source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class Entity:
    """An ERP record type. The ERP sends every field as a string, including dates and amounts.

    Extract file names start with ``prefix``, which defaults to the entity name.
    """

    name: str
    field_names: str
    dated_by: str | None = None
    prefix: str | None = None

    @property
    def headings(self) -> list[str]:
        """The field names as they appear in the header of an extract file."""
        return self.field_names.upper().split()

    @property
    def columns(self) -> list[str]:
        """The field names normalized to column names; ``/bev1/luleinh`` becomes ``bev1_luleinh``."""
        return [name.strip("/").replace("/", "_") for name in self.field_names.split()]

    @property
    def schema(self) -> StructType:
        """The all-string schema of the ERP fields, without delivery metadata."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def delivered_schema(self) -> StructType:
        """The entity schema plus a ``delivery`` column holding each row's delivery number."""
        return self.schema.add("delivery", IntegerType())


# ERP field names for each entity, in source order.
MATERIALS = Entity(
    "mara",
    """matnr ersda ernam laeda pstat mtart mbrsh matkl bismt meins brgew ntgew gewei volum raube spart laeng breit
    hoehe mstde mstdv taklv mhdrz mhdhb mhdlp inhal vpreh inhbr compl iprkz whstc whmatgr /bev1/luleinh
    /bev1/luldegrp voleh aenam mfrpn mfrnr groes lvorm aeszn ferth extwg prdha""",
    dated_by="ersda",
)
MOVEMENT_HEADERS = Entity(
    "mkpf",
    "mblnr mjahr vgart blart blaum bldat budat cpudt cputm usnam xblnr bktxt",
    dated_by="budat",
)
MOVEMENT_LINES = Entity(
    "mseg",
    """mblnr mjahr zeile line_id parent_id line_depth bwart matnr werks lgort charg shkzg waers dmbtr menge meins
    erfmg erfme ebeln kokrs gjahr bukrs belnr kzstr prctr sakto exbwr vfdat matbf urzei hsdat kunnr sjahr smbln
    smblp lfbnr xauto""",
    dated_by="hsdat",
)
VALUATIONS = Entity(
    "mbewh",
    "matnr bwkey bwtar lfgja lfmon lbkum salk3 vprsv verpr stprs peinh bklas salkv vksal",
)
POSTINGS = Entity(
    "bsim",
    "matnr bwkey bwtar belnr gjahr buzei buzid shkzg dmbtr menge meins budat bldat blart",
    dated_by="budat",
)
BILLING_HEADERS = Entity(
    "vbrk",
    """vbeln fkart fktyp vbtyp waerk vkorg vtweg kalsm knumv vsbed fkdat belnr kdgrp bzirk pltyp rfbsk kurrf zterm
    ktgrd bukrs taxk1 netwr ernam erzet erdat stafo kunrg kunag aedat sfakn stceg fkart_rl fkdat_rl mansp spart
    kkber knkli cmwae cmkuf hityp_pr bstnk_vf xblnr zuonr mwsbk fksto kurrf_dat kidno bupla knuma land1""",
    dated_by="fkdat",
)
BILLING_LINES = Entity(
    "vbrp",
    """vbeln posnr uepos fkimg vrkme meins ntgew brgew gewei volum voleh prsdt kursk netwr vgbel vgpos matnr arktx
    charg matkl pstyv posar prodh vstel spart werks taxm1 skfbp kondm ktgrm vkbur spara shkzg ernam erdat erzet
    lgort stafo wavwr kzwi1 kzwi2 kzwi3 kzwi4 kzwi5 kzwi6 prctr kvgr1 kvgr2 mvgr1 mvgr2 matwa bonba kostl paobjnr
    cmpre bzirk_auft konda_auft vkorg_auft vtweg_auft autyp knuma_ag mwsbp augru_auft brtwr kursk_dat
    msr_refund_code msr_ret_reason vgtyp aubel aupos prsfd sktof vkgrp""",
    dated_by="prsdt",
)

ENTITIES = (
    MATERIALS,
    MOVEMENT_HEADERS,
    MOVEMENT_LINES,
    VALUATIONS,
    POSTINGS,
    BILLING_HEADERS,
    BILLING_LINES,
)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

# Delivery number of historical rows; all other rows are staged.
HISTORY_DELIVERY = 0

SOURCE_SCHEMAS: dict[str, StructType | str] = {
    "movement_lines": MOVEMENT_LINES.delivered_schema,
    "movement_headers": MOVEMENT_HEADERS.delivered_schema,
    "billing_headers": BILLING_HEADERS.delivered_schema,
    "billing_lines": BILLING_LINES.delivered_schema,
    "stock_balances": VALUATIONS.schema,
    "extract_lines": "file_path string, delivery int, line_no bigint, line_text string",
    "pos_lines": (
        "invoice_number bigint, is_return boolean, company string, warehouse string, create_date int, "
        "item_number string, invoice_type int, invoice_quantity decimal(12,2), local_amount decimal(15,2), "
        "lot_number string"
    ),
    "item_master": (
        "item_number string, company string, record_type string, create_date int, specification1 string, "
        "dimension_x string, dimension_y string, business_area string, alias_number string, warehouse string"
    ),
    "price_list": (
        "item_number string, company string, entitycode1 string, sales_campaign string, valid_from int, "
        "create_date int, create_time int, sales_price decimal(15,2)"
    ),
    "footfall": "shop_no string, traffic_date timestamp_ntz, in_count bigint",
    "stores": "store_code string, shop_no string, active int",
    "job_parameters": "param_field string, param_type string, param_value string",
}
