-- Grid points of the search space with no logged trial.
WITH g AS (SELECT param, unnest(grid) AS v FROM search_space),
pts AS (
  SELECT e.v::INT AS epoch, l.v::INT AS reg_lambda, ga.v::INT AS gamma, c.v::INT AS cover,
         lr.v AS learning_rate, q.v::INT AS quantiles, t.v::INT AS tree_height,
         f.v AS feature_ratio, s.v AS sample_ratio
  FROM (SELECT v FROM g WHERE param = 'epoch') e, (SELECT v FROM g WHERE param = 'reg_lambda') l,
       (SELECT v FROM g WHERE param = 'gamma') ga, (SELECT v FROM g WHERE param = 'cover') c,
       (SELECT v FROM g WHERE param = 'learning_rate') lr,
       (SELECT v FROM g WHERE param = 'quantiles') q, (SELECT v FROM g WHERE param = 'tree_height') t,
       (SELECT v FROM g WHERE param = 'feature_ratio') f,
       (SELECT v FROM g WHERE param = 'sample_ratio') s)
SELECT * FROM pts
EXCEPT
SELECT epoch, reg_lambda, gamma, cover, learning_rate, quantiles, tree_height, feature_ratio,
       sample_ratio FROM trial_log
