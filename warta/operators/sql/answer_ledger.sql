-- after routed_questions
SELECT coalesce(rq.query, '') AS query, context, 'Berdasarkan data terkini:' || chr(10) || substr(context, 1, 300) || '...' AS answer,
  FALSE AS from_model, count(*) AS questions, min(q.asked_at) AS first_asked
FROM rq JOIN questions q USING (question_id) GROUP BY ALL
