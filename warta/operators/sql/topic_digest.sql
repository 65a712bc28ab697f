-- after question_texts
SELECT question_id, digest AS context FROM qt
