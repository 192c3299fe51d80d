"""DuckDB reference SQL that computes the social queries' expected results from source tables."""

from spokehouse.queries.sensors_sql import parse_time_sql

_SPACE = r"\t-\r\x{85}\p{Z}"

SENTIMENT_SCORES = rf"""
WITH tokens AS (
    SELECT post_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT post_id, regexp_extract_all(lower(tweet_text), '\pL+|!') AS found FROM social_posts
    )
), in_context AS (
    SELECT post_id, token, count(polarity) OVER post AS hit_no,
           polarity * coalesce(lag(intensity) OVER post, 1) * CASE
               WHEN lag(token) OVER post IN ('no', 'not', 'never') THEN -0.5
               WHEN lag(token, 2) OVER post IN ('no', 'not', 'never')
                    AND lag(intensity) OVER post IS NOT NULL THEN -0.5
               ELSE 1 END AS worth
    FROM tokens LEFT JOIN sentiment_lexicon ON word = token
    WINDOW post AS (PARTITION BY post_id ORDER BY place)
), hits AS (
    SELECT post_id,
           greatest(-1, least(1, max(worth) * pow(1.25, count(*) FILTER (token = '!')))) AS worth
    FROM in_context WHERE hit_no > 0 GROUP BY post_id, hit_no
)
SELECT post_id, coalesce(avg(worth), 0) AS sentiment_score,
       CASE WHEN round(avg(worth), 9) > 0.1 THEN 'Positive'
            WHEN round(avg(worth), 9) < -0.1 THEN 'Negative'
            ELSE 'Neutral' END AS sentiment_category
FROM social_posts LEFT JOIN hits USING (post_id)
WHERE regexp_matches(tweet_text, '[^{_SPACE}]')
GROUP BY post_id
"""

WORD_OCCURRENCES = r"""
SELECT * FROM (
    SELECT post_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT post_id, regexp_extract_all(
            regexp_replace(lower(tweet_text), 'n''t($|[^\pL\p{Nd}])', '\1', 'g'),
            '[\pL\p{Nd}]+(?:-[\pL\p{Nd}]+)*') AS found
        FROM social_posts
    )
) WHERE regexp_full_match(word, '\pL{3,}')
"""

EXACT_WORD_COUNTS = (
    f"SELECT word, count(*) AS occurrences FROM ({WORD_OCCURRENCES}) GROUP BY word"
)

TOP_WORDS = f"""
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, min(place))::INT
           AS word_rank,
       word, count(*) AS word_count
FROM ({WORD_OCCURRENCES}) GROUP BY post_id, word QUALIFY word_rank <= 10
"""

DATED_SCORES = f"""
SELECT post_id, strftime(collected_at, '%Y%m%d')::INT AS datekey,
       sentiment_category AS category_name, sentiment_score
FROM ({SENTIMENT_SCORES}) JOIN social_posts USING (post_id) WHERE collected_at IS NOT NULL
"""

DAILY_WORDS = f"""
SELECT datekey, category_name, word, count(*) AS posts
FROM ({DATED_SCORES}) JOIN ({TOP_WORDS}) USING (post_id)
GROUP BY datekey, category_name, word
QUALIFY row_number() OVER (PARTITION BY datekey, category_name ORDER BY posts DESC, word) <= 50
"""

SENTIMENT_FACTS = f"""
SELECT datekey,
       list_position(['Positive', 'Negative', 'Neutral'], category_name)::BIGINT AS sentiment_id,
       category_name, tweet_count, avg_sentiment_score,
       '[' || coalesce(listed, '') || ']' AS top_words_json
FROM (
    SELECT datekey, category_name, count(*) AS tweet_count,
           avg(sentiment_score) AS avg_sentiment_score
    FROM ({DATED_SCORES}) GROUP BY ALL
) LEFT JOIN (
    SELECT datekey, category_name,
           string_agg('(''' || word || ''', ' || posts || ')', ', ' ORDER BY posts DESC, word)
               AS listed
    FROM ({DAILY_WORDS}) GROUP BY ALL
) USING (datekey, category_name)
"""

WORD_FREQUENCIES = (
    f"SELECT word, sum(posts)::BIGINT AS frequency FROM ({DAILY_WORDS}) GROUP BY 1"
)

WORD_CLOUD = f"""
SELECT row_number() OVER (ORDER BY frequency DESC, word)::INT AS word_rank, word, frequency
FROM ({WORD_FREQUENCIES}) QUALIFY word_rank <= 100
"""

SENTIMENT_TOTALS = f"""
SELECT category_name AS sentiment, count(*) AS total_tweets, avg(sentiment_score) AS average_score
FROM ({DATED_SCORES}) GROUP BY 1
"""

LABEL_CATEGORIES = f"""
SELECT category_name, row_number() OVER (ORDER BY seed NULLS LAST, category_name) AS sentiment_id,
       coalesce(post_count, 0) AS post_count
FROM (
    SELECT upper(bare[1]) || lower(bare[2:]) AS category_name, count(*) AS post_count
    FROM (
        SELECT regexp_replace(hand_label, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS bare
        FROM social_posts
    ) WHERE bare <> '' GROUP BY 1
) FULL JOIN (VALUES ('Positive', 1), ('Negative', 2), ('Neutral', 3)) seeds (category_name, seed)
USING (category_name)
"""

BRAND_MENTIONS = f"""
SELECT posting_date, count(*) AS post_count, count(*) FILTER (mention) AS mention_count,
       count(*) FILTER (mention AND sentiment_category = 'Positive') AS positive_mentions,
       count(*) FILTER (mention AND sentiment_category = 'Negative') AS negative_mentions,
       avg(sentiment_score) FILTER (mention) AS avg_mention_score
FROM (
    SELECT *, contains(lower(tweet_text), 'velmarra') AS mention,
           coalesce(CASE WHEN tweet_text[20:22] = ' - ' THEN {parse_time_sql('tweet_text[:19]')} END,
                    collected_at)::DATE AS posting_date
    FROM ({SENTIMENT_SCORES}) JOIN social_posts USING (post_id)
) WHERE posting_date IS NOT NULL GROUP BY posting_date
"""

TRENDING_WORDS = f"""
WITH weekly AS (
    SELECT date_trunc('week', collected_at)::DATE AS week_start, word, count(*) AS posts
    FROM ({TOP_WORDS}) JOIN social_posts USING (post_id)
    WHERE collected_at IS NOT NULL GROUP BY 1, 2
)
SELECT this.week_start,
       row_number() OVER (
           PARTITION BY this.week_start
           ORDER BY this.posts - coalesce(earlier.posts, 0) DESC, this.word)::INT AS trend_rank,
       this.word, this.posts AS post_count, coalesce(earlier.posts, 0) AS previous_count
FROM weekly this
LEFT JOIN weekly earlier ON earlier.word = this.word AND earlier.week_start = this.week_start - 7
WHERE this.posts > coalesce(earlier.posts, 0)
QUALIFY trend_rank <= 20
"""

_TERM = r"'[\pL\p{Nd}]+'"

PRODUCT_MENTIONS = f"""
WITH names AS (
    SELECT name, coalesce(sum(orderqty), 0)::BIGINT AS units_ordered,
           regexp_extract_all(lower(name), {_TERM}) AS name_terms
    FROM raw_product LEFT JOIN raw_salesorderdetail USING (productid)
    WHERE name IS NOT NULL GROUP BY name
), posts AS (
    SELECT *, unnest(list_distinct(post_terms)) AS term
    FROM (
        SELECT sentiment_score, sentiment_category,
               regexp_extract_all(lower(tweet_text), {_TERM}) AS post_terms
        FROM ({SENTIMENT_SCORES}) JOIN social_posts USING (post_id)
    )
), mentions AS (
    SELECT name, sentiment_score, sentiment_category
    FROM names JOIN posts ON term = name_terms[1]
    WHERE contains(' ' || array_to_string(post_terms, ' ') || ' ',
                   ' ' || array_to_string(name_terms, ' ') || ' ')
)
SELECT name AS product_name, count(sentiment_score) AS mention_count,
       count(*) FILTER (sentiment_category = 'Negative') AS negative_count,
       avg(sentiment_score) AS avg_sentiment_score, units_ordered
FROM names LEFT JOIN mentions USING (name) GROUP BY name, units_ordered
"""
