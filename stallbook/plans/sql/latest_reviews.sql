SELECT order_id, review_id, review_score
FROM staged_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id
) = 1
