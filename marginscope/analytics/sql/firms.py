"""DuckDB SQL for the account hierarchy and name matching queries."""

from marginscope.functions.sql import GP, LATEST_CHANGES, normalize_name

# Transitive closure of the hierarchy: one row per (account, ancestor) pair, including each account paired with itself.
_ANCESTRY = """
WITH RECURSIVE ancestry(account_id, ancestor) AS (
    SELECT account_id, account_id FROM customer_accounts
    UNION
    SELECT ancestry.account_id, parent.account_id
    FROM ancestry JOIN customer_accounts child ON child.account_id = ancestor
    JOIN customer_accounts parent ON parent.account_id = child.parent_account_id
)"""

ACCOUNT_TOP_PARENT = f"""
{_ANCESTRY}, tops AS (
    SELECT account_id AS ancestor, account_name, if(parent_account_id IS NULL, 'OK', 'ORPHAN') AS ending
    FROM customer_accounts
    WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM customer_accounts)
)
SELECT account_id, max(tops.ancestor) AS top_account_id, max(account_name) AS parentname,
       if(count(ending) > 0, count(*) - 1, NULL) AS depth, coalesce(max(ending), 'LOOP') AS status
FROM ancestry LEFT JOIN tops ON tops.ancestor = ancestry.ancestor
GROUP BY account_id
"""

ACCOUNT_HIERARCHY_MARGIN = f"""
{_ANCESTRY}
SELECT ancestor AS account_id, count(DISTINCT a.account_id) AS subtree_accounts,
       coalesce(sum(sales_amt) FILTER (a.account_id = ancestor), 0) AS own_revenue,
       coalesce(sum(sales_amt), 0) AS subtree_revenue, coalesce(sum({GP}), 0) AS subtree_gp
FROM ancestry a LEFT JOIN {LATEST_CHANGES} l ON l.account_id = a.account_id AND change_type <> 'D'
GROUP BY ancestor
"""

ACCOUNT_DUPLICATE_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT *, {normalize_name("account_name")} AS form FROM customer_accounts
), links(a, b) AS (
    SELECT c.account_id, p.account_id FROM named c JOIN named p ON c.parent_account_id = p.account_id
    UNION SELECT account_id, min(account_id) OVER (PARTITION BY form) FROM named WHERE form IS NOT NULL
    UNION SELECT account_id, min(account_id) OVER (PARTITION BY payer_ref) FROM named WHERE payer_ref <> ''
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(origin, account_id) AS (
    SELECT account_id, account_id FROM named WHERE account_id NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = account_id AND b > origin
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (parent_account_id IS NULL) OVER (PARTITION BY group_id) AS top_accounts
FROM (SELECT account_id, min(origin) AS group_id FROM reached GROUP BY ALL) JOIN named USING (account_id)
"""

# Two strings are within edit distance 1 if they match after deleting a character from one of them, or from both at the
# same position.
SIMILAR_ACCOUNT_NAMES = f"""
WITH names AS (
    SELECT parentname, {normalize_name("parentname")} AS form, coalesce(sum(sales_amt), 0) AS revenue
    FROM margin_fact GROUP BY parentname HAVING form IS NOT NULL
), variants AS (
    SELECT *, if(cut = 0, form, left(form, cut - 1) || substr(form, cut + 1)) AS variant
    FROM (SELECT *, unnest(range(length(form) + 1)) AS cut FROM names)
)
SELECT DISTINCT a.parentname AS name_a, b.parentname AS name_b, (a.form <> b.form)::BIGINT AS distance,
       a.revenue AS revenue_a, b.revenue AS revenue_b
FROM variants a JOIN variants b USING (variant)
WHERE a.parentname < b.parentname AND (a.cut = b.cut OR a.cut = 0 OR b.cut = 0)
"""
