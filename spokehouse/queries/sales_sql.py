"""DuckDB reference SQL that computes the sales queries' expected results from source tables."""

PRODUCTS = "SELECT productid, name, color, size, weight FROM raw_product"

CUSTOMERS = """
SELECT customerid, firstname || ' ' || lastname AS name, title,
       additionalcontactinfo AS demographic
FROM raw_customer JOIN raw_person ON personid = businessentityid
"""

STORES_AND_VENDORS = """
SELECT 'dim_' || unittype AS dim_table, unitid AS member_id, name AS member_name
FROM raw_orgunit WHERE unittype IN ('store', 'vendor')
"""

EMPLOYEES = """
SELECT businessentityid AS employeeid, firstname || ' ' || lastname AS fullname, jobtitle,
       name AS department
FROM raw_person
JOIN raw_employeedepartmenthistory USING (businessentityid)
JOIN raw_orgunit ON unitid = departmentid AND unittype = 'department'
WHERE persontype IN ('EM', 'SP') AND enddate IS NULL
QUALIFY row_number() OVER (PARTITION BY businessentityid ORDER BY name NULLS LAST) = 1
"""

CALENDAR = """
SELECT strftime(fulldate, '%Y%m%d')::INT AS datekey, fulldate, day(fulldate)::INT AS day,
       month(fulldate)::INT AS month, year(fulldate)::INT AS year
FROM (
    SELECT unnest(generate_series(
        least(min(orderdate)::DATE, DATE '2010-01-01'),
        greatest(max(orderdate)::DATE, DATE '2025-12-31'),
        INTERVAL 1 DAY))::DATE AS fulldate
    FROM raw_salesorderheader
)
"""

DATED_LINES = """
SELECT salesorderid, salesorderdetailid, productid, orderqty, unitprice, unitpricediscount,
       orderdate, customerid, salespersonid,
       (orderqty * (unitprice - unitpricediscount))::DECIMAL(38, 4) AS amount
FROM raw_salesorderdetail JOIN raw_salesorderheader USING (salesorderid)
WHERE orderdate IS NOT NULL
"""

LINE_FACTS = f"""
SELECT salesorderid, salesorderdetailid, productid, customerid, storeid,
       businessentityid AS vendorid, salespersonid AS employeeid,
       strftime(orderdate, '%Y%m%d')::INT AS datekey, orderqty::INT AS qtyproduct, unitprice,
       unitpricediscount AS unitpricedisc, amount AS totalpenjualan
FROM ({DATED_LINES})
LEFT JOIN raw_customer USING (customerid)
LEFT JOIN raw_productvendor USING (productid)
"""

_DIMENSION_KEY_QUERIES = {
    "product": "SELECT productid FROM raw_product",
    "customer": f"SELECT customerid FROM ({CUSTOMERS})",
    "store": "SELECT unitid FROM raw_orgunit WHERE unittype = 'store'",
    "vendor": "SELECT unitid FROM raw_orgunit WHERE unittype = 'vendor'",
    "employee": f"SELECT employeeid FROM ({EMPLOYEES})",
}

_MATCHED_KEY_COUNTS = ", ".join(
    f"count(*) FILTER ({name}id IN ({key_query})) AS with_{name}"
    for name, key_query in _DIMENSION_KEY_QUERIES.items()
)

MONTHLY_RECONCILIATION = f"""
SELECT datekey // 10000 AS year, datekey // 100 % 100 AS month, count(*) AS fact_rows,
       sum(totalpenjualan) AS total_sales, {_MATCHED_KEY_COUNTS}
FROM ({LINE_FACTS}) GROUP BY 1, 2
"""

_UNMATCHED_KEYS = " UNION ALL ".join(
    f"SELECT '{name}id', {name}id FROM facts "
    f"WHERE {name}id IS NOT NULL AND {name}id NOT IN ({key_query})"
    for name, key_query in _DIMENSION_KEY_QUERIES.items()
)

ORPHAN_KEYS = f"""
WITH facts AS ({LINE_FACTS})
SELECT key_column, key_value, count(*) AS fact_rows
FROM (
    SELECT 'datekey' AS key_column, datekey::BIGINT AS key_value
    FROM facts WHERE datekey NOT BETWEEN 20100101 AND 20251231
    UNION ALL {_UNMATCHED_KEYS}
) GROUP BY ALL
"""

TOTALS_BY_BATCH = f"""
SELECT CASE WHEN modifieddate < '2020-01-01' THEN 1
            WHEN modifieddate < '2024-01-01' THEN 2 ELSE 3 END AS batch_no,
       datekey // 10000 AS order_year, count(*) AS fact_rows, sum(qtyproduct)::BIGINT AS quantity,
       sum(totalpenjualan) AS total_sales
FROM ({LINE_FACTS}) JOIN raw_salesorderheader USING (salesorderid)
GROUP BY 1, 2
"""

SALES_BY_PRODUCT = f"""
SELECT name AS product_category, sum(totalpenjualan) AS total_sales
FROM ({LINE_FACTS}) JOIN raw_product USING (productid)
GROUP BY name ORDER BY total_sales DESC NULLS FIRST
"""

SALES_BY_PRODUCT_IN_2010 = f"""
SELECT name AS product_category, sum(totalpenjualan) AS total_sales
FROM ({LINE_FACTS}) JOIN raw_product USING (productid)
WHERE datekey // 10000 = 2010
GROUP BY name ORDER BY total_sales DESC NULLS FIRST
"""

LINE_SALES_BY_PRODUCT = f"""
SELECT name AS product_category, sum(amount) AS total_sales
FROM ({DATED_LINES}) JOIN raw_product USING (productid)
GROUP BY name ORDER BY total_sales DESC NULLS FIRST
"""

VENDOR_SALES_SINCE_2020 = f"""
SELECT vendorid, name AS vendorname, datekey // 10000 AS year,
       sum(qtyproduct)::BIGINT AS quantity, sum(totalpenjualan) AS total_sales
FROM ({LINE_FACTS}) JOIN raw_orgunit ON unitid = vendorid AND unittype = 'vendor'
WHERE datekey >= 20200101
GROUP BY 1, 2, 3
"""

VENDOR_FANOUT = f"""
SELECT productid,
       (SELECT count(*) FROM raw_productvendor v WHERE v.productid = l.productid) AS vendor_count,
       lowest_vendorid, line_count, line_sales, fact_rows, fact_sales_total,
       fact_sales_total - line_sales AS overstated
FROM (
    SELECT productid, count(*) AS line_count, sum(amount) AS line_sales
    FROM ({DATED_LINES}) GROUP BY productid
) l JOIN (
    SELECT productid, min(vendorid) AS lowest_vendorid, count(*) AS fact_rows,
           sum(totalpenjualan) AS fact_sales_total
    FROM ({LINE_FACTS}) GROUP BY productid
) USING (productid)
"""

STORE_ROLLUP = f"""
SELECT grain, storeid, year, month, name AS storename, order_count, quantity, total_sales
FROM (
    SELECT CASE grouping(storeid, year, month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'store' ELSE 'all' END AS grain,
           storeid, year, month, count(DISTINCT salesorderid) AS order_count,
           sum(orderqty)::BIGINT AS quantity, sum(amount) AS total_sales
    FROM (
        SELECT *, year(orderdate)::INT AS year, month(orderdate)::INT AS month
        FROM ({DATED_LINES}) LEFT JOIN raw_customer USING (customerid)
    )
    GROUP BY ROLLUP (storeid, year, month) HAVING count(*) > 0
) LEFT JOIN raw_orgunit ON unitid = storeid AND unittype = 'store'
"""

SALESPERSON_RANKS = f"""
WITH yearly AS (
    SELECT year(orderdate)::INT AS year, employeeid, fullname, department,
           sum(amount) AS total_sales
    FROM ({DATED_LINES}) JOIN ({EMPLOYEES}) ON employeeid = salespersonid
    WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       rank() OVER (PARTITION BY this.department, this.year ORDER BY this.total_sales DESC)::INT
           AS department_rank,
       this.total_sales - earlier.total_sales AS sales_change
FROM yearly this
LEFT JOIN yearly earlier ON earlier.employeeid = this.employeeid AND earlier.year = this.year - 1
"""

CUSTOMER_VALUE = f"""
SELECT customerid, name, coalesce(order_count, 0) AS order_count, first_order_date,
       last_order_date, coalesce(total_sales, 0) AS total_sales, favourite_productid
FROM ({CUSTOMERS})
LEFT JOIN (
    SELECT customerid, count(DISTINCT salesorderid) AS order_count,
           min(orderdate)::DATE AS first_order_date, max(orderdate)::DATE AS last_order_date,
           sum(amount) AS total_sales
    FROM ({DATED_LINES}) GROUP BY customerid
) USING (customerid)
LEFT JOIN (
    SELECT customerid, productid AS favourite_productid
    FROM ({DATED_LINES}) WHERE productid IS NOT NULL GROUP BY customerid, productid
    QUALIFY row_number() OVER (
        PARTITION BY customerid ORDER BY count(DISTINCT salesorderid) DESC, productid) = 1
) USING (customerid)
"""

PRODUCT_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY productid) AS orders
    FROM (
        SELECT DISTINCT salesorderid, productid FROM raw_salesorderdetail
        WHERE productid IS NOT NULL
    )
)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT salesorderid) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

EXACT_BUYERS = f"""
SELECT productid, coalesce(strftime(orderdate, '%Y'), 'all') AS period, count(*) AS line_count,
       count(DISTINCT customerid) AS buyers
FROM ({DATED_LINES}) WHERE productid IS NOT NULL AND customerid IS NOT NULL
GROUP BY productid, ROLLUP (strftime(orderdate, '%Y'))
"""

MONTHLY_UNITS_2025 = f"""
SELECT p.productid, p.month::INT AS month,
       coalesce(sum(orderqty) FILTER (year(orderdate) = 2025), 0)::BIGINT AS actual_units,
       coalesce(sum(orderqty) FILTER (year(orderdate) = 2024), 0)::BIGINT AS last_year_units
FROM (SELECT productid, unnest(range(1, 13)) AS month FROM raw_product) p
LEFT JOIN ({DATED_LINES}) l ON l.productid = p.productid AND month(orderdate) = p.month
GROUP BY 1, 2
"""

DEPARTMENT_SALES = """
SELECT year, departmentid, name AS department, count(DISTINCT salespersonid) AS salesperson_count,
       count(DISTINCT salesorderid) AS order_count, sum(amount)::DECIMAL(38,4) AS total_sales
FROM (
    SELECT year(orderdate)::INT AS year, salespersonid, salesorderid,
           orderqty * (unitprice::DECIMAL(30,4) - unitpricediscount) AS amount, (
               SELECT departmentid FROM raw_employeedepartmenthistory
               WHERE businessentityid = salespersonid AND startdate <= orderdate::DATE
                 AND (enddate IS NULL OR orderdate::DATE <= enddate)
               ORDER BY startdate DESC, departmentid LIMIT 1
           ) AS departmentid
    FROM raw_salesorderdetail JOIN raw_salesorderheader USING (salesorderid)
    WHERE orderdate IS NOT NULL AND salespersonid IS NOT NULL
) LEFT JOIN raw_orgunit ON unitid = departmentid AND unittype = 'department'
GROUP BY year, departmentid, name
"""
