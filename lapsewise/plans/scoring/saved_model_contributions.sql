-- uses: live_model, model_input_values
WITH RECURSIVE nodes AS (
    SELECT unnest(nodes, recursive := true) FROM live_model
), input_numbers AS (
    SELECT unnest(inputs).input_name AS input_name, generate_subscripts(inputs, 1)::INT AS input_no FROM live_model
), branches AS (
    SELECT p.tree, p.node AS parent, c.node, p.input_name, c.cover / p.cover AS share,
        if(c.node = p.no_node, p.threshold, '-inf'::DOUBLE) AS low,
        if(c.node = p.yes_node, p.threshold, 'inf'::DOUBLE) AS high
    FROM nodes p JOIN nodes c ON c.tree = p.tree AND c.node IN (p.yes_node, p.no_node)
), ancestry AS (
    SELECT row_number() OVER (ORDER BY tree, node) AS leaf, leaf_value, tree, node FROM nodes WHERE input_name IS NULL
    UNION ALL
    SELECT leaf, leaf_value, tree, parent FROM ancestry JOIN branches USING (tree, node)
), players AS (
    -- Each leaf is a game of its own, among the inputs on its path. Sets of them are bit masks.
    SELECT leaf, leaf_value, input_no, max(low) AS low, min(high) AS high, product(share) AS share,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY input_no) - 1) AS flag,
        count(*) OVER (PARTITION BY leaf)::INT AS n
    FROM ancestry JOIN branches USING (tree, node) JOIN input_numbers USING (input_name)
    GROUP BY leaf, leaf_value, input_no
), worth AS (
    SELECT leaf, passed, known, leaf_value * product(if(known & flag > 0, (passed & flag > 0)::INT, share)) AS worth
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM (SELECT *, unnest(range(1 << n)) AS passed FROM players))
    GROUP BY leaf, leaf_value, passed, known
), shapley AS (
    SELECT p.leaf, a.passed, input_no,
        sum((b.worth - a.worth) * factorial(bit_count(a.known)) * factorial(n - bit_count(b.known)) / factorial(n))
            AS part
    FROM players p
    JOIN worth a ON a.leaf = p.leaf AND a.known & flag = 0
    JOIN worth b ON b.leaf = p.leaf AND b.passed = a.passed AND b.known = a.known + flag
    GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY msno, cutoff_date)::INT AS row_no
    FROM model_input_values JOIN input_numbers USING (input_name)
), patterns AS (
    SELECT row_no, leaf, bit_or(if(value >= low AND value < high, flag, 0)) AS passed
    FROM numbered JOIN players USING (input_no)
    GROUP BY ALL
), totals AS (
    SELECT row_no, input_no, sum(part) AS total FROM patterns JOIN shapley USING (leaf, passed) GROUP BY ALL
)
SELECT msno, cutoff_date,
    row_number() OVER (PARTITION BY row_no ORDER BY round(abs(coalesce(total, 0)), 12) DESC, input_name)::INT
        AS driver_rank,
    input_name, coalesce(total, 0) AS contribution
FROM numbered LEFT JOIN totals USING (row_no, input_no)
QUALIFY driver_rank <= 3
