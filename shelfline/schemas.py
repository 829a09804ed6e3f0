"""Declared schemas of the raw retail tables.

Jobs never infer a schema: each table is read and cast to the types below, so
a producer that widens or renames a column fails loudly at the scan.
Money and quantities are decimal(18,4), unit costs decimal(18,6).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
UNIT_COST = DecimalType(18, 6)
L, I, S, D, T = LongType(), IntegerType(), StringType(), DateType(), TimestampNTZType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


TABLES: dict[str, StructType] = {
    "parties": _struct(
        ("codigo", L), ("digito", I), ("nome_fantasia", S), ("tipofilial", S),
        ("natureza", S), ("dtinivenda", D), ("regiao", L), ("uf", S), ("emprpriadm", L),
    ),
    "products": _struct(
        ("prod", L), ("digito", I), ("dprod", S), ("tp", I), ("linha", S), ("marca", S),
        ("marcaprop", S), ("dep", L), ("sec", L), ("grp", L), ("sgrp", L), ("forn", L),
        ("compr", L), ("sailin", I), ("ultent", I), ("perec", S), ("pp", S), ("pai", L),
        ("sa", I), ("deposito", L), ("emb", MONEY), ("embtrf", MONEY), ("cus_med", UNIT_COST),
        ("cod_saz", I), ("ean", L),
    ),
    "positions": _struct(
        ("prod", L), ("filial", L), ("estqqtd", MONEY), ("cm", UNIT_COST),
        ("dt_ult_fat", D), ("bloqueio", I), ("ep", MONEY),
    ),
    "prices": _struct(
        ("pre_loja", L), ("pre_nivel", I), ("pre_cod_item", L), ("pre_tipo", S),
        ("pre_dat_inicio", I), ("pre_prioridade", I), ("pre_dat_fim", I),
        ("pre_preco", MONEY), ("pre_custo", UNIT_COST), ("pre_cod_oferta", L),
    ),
    "daily_sales": _struct(
        ("dia", I), ("filial", L), ("produto", L), ("vda_vlr", MONEY), ("vda_qtd", MONEY),
        ("vda_dev_vlr", MONEY), ("vda_dev_qtd", MONEY),
    ),
    "receipts": _struct(
        ("cap_filial", L), ("cap_data", I), ("cap_nr_pdv", I), ("cap_nr_cupom", L),
        ("cap_cancelado", S), ("cap_tipo_transacao", S), ("cap_dthr", T),
    ),
    "receipt_lines": _struct(
        ("det_filial", L), ("det_data", I), ("det_nr_pdv", I), ("det_nr_cupom", L),
        ("det_seq", I), ("det_cod_item", L), ("det_total", MONEY), ("det_qtde", MONEY),
    ),
    "discount_log": _struct(
        ("loja_log", L), ("data_log", T), ("cod_item", L), ("nom_prd", S), ("qtd_log", MONEY),
        ("preco_log", MONEY), ("vlr_desc", MONEY), ("loaded_at", T),
    ),
    "approved_prices": _struct(
        ("batch_date", D), ("seq", I), ("product_id", S), ("loc_level", S), ("loc_id", S),
        ("approved_price", MONEY), ("approved_date", D), ("effective_date", D), ("due_date", D),
        ("offer_id", S), ("price_type", S), ("effective_price_flag", S), ("create_user_id", S),
    ),
    "offers": _struct(
        ("batch_date", D), ("seq", I), ("offer_id", S), ("event_id", S), ("sub_event_id", S),
        ("activity_id", S), ("offer_desc", S), ("origin_id", S), ("offer_type_id", S),
        ("offer_status", S), ("offer_start_date", D), ("offer_end_date", D),
        ("offer_attr_01_date", T), ("offer_attr_02_date", T), ("record_status", S),
        ("create_user_id", S),
    ),
    "offer_products": _struct(
        ("batch_date", D), ("seq", I), ("offer_id", S), ("sku_id", S), ("loc_id", S),
        ("qty", MONEY), ("val_type", S), ("promo_price", MONEY), ("publish_price", MONEY),
        ("offer_product_attr_01_no", MONEY), ("review_comments", S), ("record_status", S),
        ("create_user_id", S),
    ),
    "order_quantities": _struct(
        ("batch_date", D), ("seq", I), ("sku_id", S), ("store_id", S), ("need_qty", MONEY),
        ("roq_qty", MONEY), ("woq_qty", MONEY), ("woq_status", S), ("calculation_date", D),
        ("approve_datetime", T), ("approve_user_id", S), ("main_supplier_id", S),
        ("supplier_id", S), ("stock_cat", S), ("wh_lead_time", I), ("supplier_lead_time", I),
        ("create_datetime", T),
    ),
    # The tables below hold several record types; `registro` names a row's type.
    "trade_records": _struct(
        ("registro", S),
        # Open order lines, one snapshot a day: the order book and what logistics has picked up.
        ("pedido", L), ("foto", I), ("linha", I), ("destino", L), ("origem", L), ("cod_prod", L),
        ("qtd_ped", MONEY), ("qtd_ent", MONEY), ("emb", MONEY), ("prc_unit", MONEY), ("dtaemi", I),
        ("dia_ini", I), ("cond_pagto", L),
        # Closed orders and their lines.
        ("loja", L), ("forn", L), ("dtaped", I), ("dtaini", I), ("item", L), ("qtdped", MONEY),
        ("custo", MONEY), ("ipi", MONEY),
        # Invoices and their lines.
        ("nro_nota", L), ("oper", L), ("loj_org", L), ("loj_dst", L), ("dta_agenda", I),
        ("situacao", S), ("nro_pedido", L), ("quanti_un", MONEY), ("base_emb", MONEY),
        ("prc_emb", MONEY), ("prc_un", MONEY),
        # Payment terms, invoice operations and ERP offers.
        ("pgt_codigo", L), ("pgt_prz_medio", MONEY), ("tbc_agenda", L), ("tbc_sentido", S),
        ("tbc_compra", S), ("ofta_cod_oferta", L), ("ofta_tipo", S), ("ofta_descricao", S),
        ("ofta_ini_vig", I), ("ofta_fim_vig", I), ("ofta_liberada", S),
    ),
    "item_records": _struct(
        ("registro", S), ("prod", L), ("categoria", I), ("figura", L), ("pis_alq", MONEY),
        ("cof_alq", MONEY), ("condpgto", L), ("dv", I), ("fv", I), ("pe", I), ("forn", L),
        ("abs_codigo", L), ("abs_codsim", L), ("abs_tipo", S), ("rece_produto", L),
        ("rece_componente", L), ("rece_fator", DecimalType(18, 7)), ("tfi_figura", L),
        ("tfi_origem", S), ("tfi_destino", S), ("tfi_regime", S), ("tfi_tabela", S), ("tfi_cfop", I),
        ("tfi_inicio", I), ("tfi_aliq", MONEY), ("tfi_reducao", MONEY),
    ),
    "store_records": _struct(
        ("registro", S), ("dia", I), ("filial", L), ("produto", L), ("estq_qtd", MONEY),
        ("estq_cm", UNIT_COST), ("mta_id", L), ("secao", L), ("grupo", L), ("subgrupo", L),
        ("mta_vda", MONEY), ("mta_mrg", MONEY), ("loj_codigo", L), ("loj_regime", S),
    ),
    "market_records": _struct(
        ("registro", S), ("codigo_produto", L), ("dia", I), ("origem", I), ("tran_type", S),
        ("codigo_bandeira", L), ("codigo_concorrente", L), ("preco_concorrente", MONEY),
        ("promocao", S), ("foto", S), ("pof_cod_oferta", L), ("pof_loja", L), ("pof_cod_item", L),
        ("pof_preco_ofta", MONEY), ("cod_saz", L), ("descr_saz", S), ("dt_ini_saz", D),
        ("dt_fim_saz", D), ("dia_pedido", I), ("freq_pedidos", I), ("data_compra", D),
    ),
}
