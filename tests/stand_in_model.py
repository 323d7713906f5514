"""A made-up language model that a session setting can name."""


def _model():
    def complete(prompt: str) -> str:
        return {
            "How many orders?": "```sql\nSELECT count(*) AS n FROM fact_orders\n```",
            "Who sells?": "SELECT seller_name FROM dim_seller ORDER BY seller_name DESC",
        }[prompt.rpartition(": ")[2]]

    return complete


# As an inner function it reaches the executors by value.
complete = _model()
