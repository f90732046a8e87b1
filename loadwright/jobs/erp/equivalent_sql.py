"""DuckDB SQL equivalents of the ERP jobs."""

# Cast through VARCHAR so that rounding applies to the double's decimal representation.
_AMOUNT_TEMPLATE = (
    "TRY_CAST(round(TRY_CAST({}::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(15,2))"
)

ORDER_ITEMS = f"""
SELECT *, {_AMOUNT_TEMPLATE.format("l_extendedprice")} AS net,
       TRY_CAST(round(net::DECIMAL(19,2) * {_AMOUNT_TEMPLATE.format("l_tax")}, 2) AS DECIMAL(15,2)) AS tax,
       TRY_CAST(net + tax AS DECIMAL(15,2)) AS gross
FROM lineitem
"""

PRODUCT_SALES = f"""
SELECT l_partkey AS productid, sum(gross)::DECIMAL(25,2) AS total_amount,
       sum(net)::DECIMAL(25,2) AS total_net_amount, sum(tax)::DECIMAL(25,2) AS total_tax
FROM ({ORDER_ITEMS}) GROUP BY l_partkey
"""

SALES_BUSINESS = f"""
SELECT o_orderkey AS salesorderid, o_orderdate::DATE AS createdat, o_custkey AS partnerid,
       {_AMOUNT_TEMPLATE.format("o_totalprice")} AS order_grossamount,
       nullif(o_orderstatus, '') AS lifecyclestatus, l_linenumber AS salesorderitem, l_partkey AS productid,
       gross AS item_grossamount, net AS item_netamount, tax AS item_taxamount,
       nullif(l_linestatus, '') AS itematpstatus, TRY_CAST(round(l_quantity) AS INTEGER) AS quantity,
       l_shipdate::DATE AS deliverydate, c_custkey AS businesspartner_id,
       nullif(c_mktsegment, '') AS partnerrole, nullif(c_name, '') AS companyname
FROM ({ORDER_ITEMS}) JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
"""

PARTNER_YEARS = f"""
SELECT partnerid, year(createdat)::INTEGER AS order_year, companyname,
       count(DISTINCT salesorderid) AS order_count, count(*) AS item_count,
       count(DISTINCT productid) AS product_count,
       coalesce(sum(order_grossamount) FILTER (item_no = 1), 0)::DECIMAL(25,2) AS order_gross,
       coalesce(sum(item_grossamount), 0)::DECIMAL(25,2) AS item_gross
FROM (SELECT *, row_number() OVER (PARTITION BY salesorderid) AS item_no FROM ({SALES_BUSINESS}))
GROUP BY ALL
"""

WIDE_SALES = """
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM (
    SELECT o.salesorderid, o.createdby, o.createdat, o.changedby, o.changedat, o.fiscvariant, o.fiscalyearperiod,
           o.noteid, o.partnerid, o.salesorg, o.currency AS order_currency, o.grossamount AS order_grossamount,
           o.netamount AS order_netamount, o.taxamount AS order_taxamount, o.lifecyclestatus, o.billingstatus,
           o.deliverystatus, i.salesorderitem, i.productid, i.currency AS item_currency,
           i.grossamount AS item_grossamount, i.netamount AS item_netamount, i.taxamount AS item_taxamount,
           i.itematpstatus, i.opitempos, i.quantity, i.quantityunit, i.deliverydate,
           p.partnerid AS businesspartner_id, p.partnerrole, p.emailaddress, p.phonenumber, p.faxnumber, p.webaddress,
           p.addressid, p.companyname, p.legalform, p.createdby AS bp_createdby, p.createdat AS bp_createdat,
           p.changedby AS bp_changedby, p.changedat AS bp_changedat, p.currency AS businesspartner_currency
    FROM (FROM erp_headers WHERE header_type = 'order') o
    JOIN erp_sales_order_items i ON i.salesorderid = o.salesorderid
    LEFT JOIN (FROM erp_headers WHERE header_type = 'partner') p ON p.partnerid = o.partnerid
)
"""
