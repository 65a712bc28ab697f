-- after question_texts
SELECT question_id, search5 AS context FROM qt
