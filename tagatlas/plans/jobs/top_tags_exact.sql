SELECT country, rnk, tag, cnt FROM dump_ranks WHERE rnk <= 10
